-- Approved spend per silver card against its total limit (DuckDB).
WITH silver_tx AS ({silver_transactions}), cards AS ({silver_cards}),
spend AS (SELECT id_cartao, SUM(valor_total_transacao) AS g FROM silver_tx
          WHERE id_cartao IS NOT NULL AND status = 1 GROUP BY id_cartao)
SELECT c.id_cartao, c.limite_total, CAST(COALESCE(s.g, 0) AS DECIMAL(27,4)) AS gasto_aprovado,
       CASE WHEN c.limite_total <> 0 THEN CAST(COALESCE(s.g, 0) AS DOUBLE) / CAST(c.limite_total AS DOUBLE) END AS utilizacao
FROM cards c LEFT JOIN spend s USING (id_cartao)
