-- Silver transactions: first loaded version of each id, typed (DuckDB).
WITH pix AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_transacao ORDER BY timestamp_ingestao_bronze, filename,
      id_conta_origem NULLS FIRST, id_conta_destino NULLS FIRST, CAST(valor AS VARCHAR) NULLS FIRST,
      chave_pix_destino NULLS FIRST, tipo_chave NULLS FIRST, descricao NULLS FIRST, status NULLS FIRST,
      "timestamp" NULLS FIRST, data_processamento NULLS FIRST) AS rn
    FROM transacoes_pix WHERE id_transacao IS NOT NULL) WHERE rn = 1
), card AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_transacao ORDER BY timestamp_ingestao_bronze, filename,
      id_cartao NULLS FIRST, CAST(valor_total AS VARCHAR) NULLS FIRST, CAST(parcelas AS VARCHAR) NULLS FIRST,
      CAST(valor_parcela AS VARCHAR) NULLS FIRST, estabelecimento NULLS FIRST, categoria NULLS FIRST,
      cidade_estabelecimento NULLS FIRST, estado_estabelecimento NULLS FIRST, modalidade NULLS FIRST,
      status NULLS FIRST, "timestamp" NULLS FIRST, data_processamento NULLS FIRST) AS rn
    FROM transacoes_cartao WHERE id_transacao IS NOT NULL) WHERE rn = 1
), u AS (
  SELECT id_transacao, id_cartao, NULL::VARCHAR AS id_conta_origem, NULL::VARCHAR AS id_conta_destino,
         NULL::VARCHAR AS chave_pix_destino, NULL::VARCHAR AS tipo_chave_pix_destino, NULL::VARCHAR AS descricao_pix,
         valor_total AS valor_total_transacao, parcelas, valor_parcela, estabelecimento, categoria,
         cidade_estabelecimento, estado_estabelecimento, modalidade, status, "timestamp" AS timestamp_transacao,
         data_processamento, timestamp_ingestao_bronze
  FROM card
  UNION ALL
  SELECT id_transacao, NULL, id_conta_origem, id_conta_destino, chave_pix_destino, tipo_chave, descricao,
         valor, NULL, NULL, NULL, NULL, NULL, NULL, NULL, status, "timestamp", data_processamento,
         timestamp_ingestao_bronze
  FROM pix
)
SELECT id_transacao, id_cartao, id_conta_origem, id_conta_destino, chave_pix_destino, tipo_chave_pix_destino,
       descricao_pix, TRY_CAST(valor_total_transacao AS DECIMAL(17,4)) AS valor_total_transacao,
       TRY_CAST(parcelas AS INTEGER) AS parcelas, TRY_CAST(valor_parcela AS DECIMAL(17,4)) AS valor_parcela,
       estabelecimento, categoria, cidade_estabelecimento, estado_estabelecimento, modalidade,
       CAST(CASE status WHEN 'aprovada' THEN 1 WHEN 'recusada' THEN 2 WHEN 'pendente' THEN 3
                        WHEN 'estornada' THEN 4 END AS TINYINT) AS status,
       CASE WHEN regexp_full_match(timestamp_transacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
            THEN TRY_CAST(replace(timestamp_transacao, 'T', ' ') AS TIMESTAMP) END AS timestamp_transacao,
       CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(data_processamento AS DATE) END AS data_processamento,
       timestamp_ingestao_bronze AS timestamp_ingestao
FROM u
