-- Silver customers: latest loaded version of each customer, typed (DuckDB).
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_cliente ORDER BY timestamp_ingestao_bronze DESC, filename DESC,
      nome DESC NULLS LAST, cpf DESC NULLS LAST, data_nascimento DESC NULLS LAST, email DESC NULLS LAST,
      telefone DESC NULLS LAST, cidade DESC NULLS LAST, estado DESC NULLS LAST, cep DESC NULLS LAST,
      data_cadastro DESC NULLS LAST, CAST(score_credito AS VARCHAR) DESC NULLS LAST) AS rn
    FROM clientes WHERE id_cliente IS NOT NULL) WHERE rn = 1
)
SELECT id_cliente, nome AS nome_cliente, cpf,
       CASE WHEN regexp_full_match(data_nascimento, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(data_nascimento AS DATE) END AS data_nascimento,
       email, regexp_replace(telefone, '[^0-9]', '', 'g') AS telefone, cidade, estado,
       TRY_CAST(NULLIF(regexp_replace(cep, '[^0-9]', '', 'g'), '') AS INTEGER) AS cep,
       CASE WHEN regexp_full_match(data_cadastro, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(data_cadastro AS DATE) END AS data_cadastro,
       TRY_CAST(score_credito AS INTEGER) AS score_credito,
       timestamp_ingestao_bronze AS timestamp_ingestao
FROM latest
