-- Transactions and exact amount per day and channel over silver transactions (DuckDB).
WITH silver_tx AS ({silver_transactions})
SELECT CAST(timestamp_transacao AS DATE) AS data,
       CASE WHEN id_cartao IS NOT NULL THEN 'cartao' ELSE 'pix' END AS canal,
       COUNT(*) AS n_transacoes,
       CAST(SUM(valor_total_transacao) AS DECIMAL(27,4)) AS valor_total
FROM silver_tx GROUP BY 1, 2
