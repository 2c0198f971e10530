-- Rows and distinct ids per channel and arrival delay in days (DuckDB).
WITH rows AS (
  SELECT 'pix' AS canal, id_transacao, data_processamento, timestamp_ingestao_bronze FROM transacoes_pix
  UNION ALL
  SELECT 'cartao', id_transacao, data_processamento, timestamp_ingestao_bronze FROM transacoes_cartao)
SELECT canal,
       CAST(date_diff('day', CASE WHEN regexp_full_match(data_processamento, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                  THEN TRY_CAST(data_processamento AS DATE) END,
                      CAST(timestamp_ingestao_bronze AS DATE)) AS INTEGER) AS atraso_dias,
       COUNT(*) AS n_linhas, COUNT(DISTINCT id_transacao) AS n_ids
FROM rows GROUP BY 1, 2
