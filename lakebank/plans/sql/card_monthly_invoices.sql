-- Instalments that each credit card owes per month (DuckDB).
WITH tx AS (SELECT * FROM ({silver_transactions}) WHERE status = 1 AND modalidade = 'crédito' AND id_cartao IS NOT NULL
            AND timestamp_transacao IS NOT NULL AND parcelas IN (1, 2, 3, 6, 12)),
due AS (SELECT id_cartao, valor_parcela, k.k AS k, date_trunc('month', timestamp_transacao) + to_months(CAST(k.k AS INTEGER)) AS mes
        FROM tx, range(0, 12) AS k(k) WHERE k.k < parcelas)
SELECT id_cartao, strftime(mes, '%Y-%m') AS mes, COUNT(*) AS n_parcelas,
       CAST(COALESCE(SUM(valor_parcela), 0) AS DECIMAL(27,4)) AS valor_fatura, COUNT(*) FILTER (k = 0) AS n_compras_novas
FROM due GROUP BY 1, 2
