-- PIX transfers per business day and key type, every status (DuckDB).
WITH silver_tx AS ({silver_transactions})
SELECT data_processamento, tipo_chave_pix_destino, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 1) AS n_aprovadas,
       CAST(SUM(valor_total_transacao) AS DECIMAL(27,4)) AS valor_total
FROM silver_tx WHERE id_cartao IS NULL GROUP BY 1, 2
