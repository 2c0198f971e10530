-- Approved purchases on cards blocked or cancelled at that moment, as far as loads had told (DuckDB).
WITH tx AS (SELECT * FROM ({silver_transactions}) WHERE status = 1 AND id_cartao IS NOT NULL AND timestamp_transacao IS NOT NULL),
known AS (
  SELECT t.id_transacao, t.id_cartao, t.timestamp_transacao, t.valor_total_transacao, c.status, c.timestamp_ingestao_bronze,
         row_number() OVER (PARTITION BY t.id_transacao ORDER BY c.timestamp_ingestao_bronze DESC, c.filename DESC,
           c.id_conta DESC NULLS LAST, c.bandeira DESC NULLS LAST, c.ultimos_4_digitos DESC NULLS LAST,
           CAST(c.limite_total AS VARCHAR) DESC NULLS LAST, CAST(c.limite_disponivel AS VARCHAR) DESC NULLS LAST,
           c.data_expiracao DESC NULLS LAST, c.status DESC NULLS LAST) AS rn
  FROM tx t JOIN cartoes c ON c.id_cartao = t.id_cartao AND c.timestamp_ingestao_bronze <= t.timestamp_transacao)
SELECT id_transacao, id_cartao, timestamp_transacao, valor_total_transacao AS valor,
       CAST(CASE status WHEN 'bloqueado' THEN 2 ELSE 3 END AS SMALLINT) AS status_cartao, timestamp_ingestao_bronze AS carregado_em
FROM known WHERE rn = 1 AND status IN ('bloqueado', 'cancelado')
