-- Transactions and amount by channel and hour of day (DuckDB).
WITH silver_tx AS ({silver_transactions})
SELECT CASE WHEN id_cartao IS NOT NULL THEN 'cartao' ELSE 'pix' END AS canal,
       CAST(hour(timestamp_transacao) AS INTEGER) AS hora, COUNT(*) AS n,
       CAST(SUM(valor_total_transacao) AS DECIMAL(27,4)) AS valor_total
FROM silver_tx GROUP BY 1, 2
