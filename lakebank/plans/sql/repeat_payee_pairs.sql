-- Sender-receiver pairs with three or more approved PIX transfers (DuckDB).
WITH silver_tx AS ({silver_transactions})
SELECT id_conta_origem, id_conta_destino, COUNT(*) AS n, CAST(SUM(valor_total_transacao) AS DECIMAL(27,4)) AS valor_total,
       MIN(timestamp_transacao) AS primeira, MAX(timestamp_transacao) AS ultima
FROM silver_tx
WHERE id_cartao IS NULL AND status = 1 AND id_conta_origem IS NOT NULL AND id_conta_destino IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) >= 3
