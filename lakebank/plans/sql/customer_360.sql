-- One profile row per silver customer (DuckDB).
WITH silver_tx AS ({silver_transactions}), cards AS ({silver_cards}), accts AS ({silver_accounts}),
     custs AS ({silver_customers}),
ok AS (SELECT * FROM silver_tx WHERE status = 1),
per_card AS (SELECT id_cartao, COUNT(*) AS n, SUM(valor_total_transacao) AS v FROM ok WHERE id_cartao IS NOT NULL GROUP BY 1),
per_acct_cards AS (SELECT c.id_conta, COUNT(*) AS n_cartoes, SUM(COALESCE(p.n, 0)) AS n_compras, SUM(COALESCE(p.v, 0)) AS valor_compras
                   FROM cards c LEFT JOIN per_card p USING (id_cartao) WHERE c.id_conta IS NOT NULL GROUP BY 1),
sent AS (SELECT id_conta_origem AS id_conta, COUNT(*) AS n, SUM(valor_total_transacao) AS v FROM ok WHERE id_cartao IS NULL GROUP BY 1),
recv AS (SELECT id_conta_destino AS id_conta, COUNT(*) AS n, SUM(valor_total_transacao) AS v FROM ok WHERE id_cartao IS NULL GROUP BY 1),
per_cust AS (
  SELECT a.id_cliente, COUNT(*) AS n_contas, SUM(COALESCE(pc.n_cartoes, 0)) AS n_cartoes,
         SUM(COALESCE(pc.n_compras, 0)) AS n_compras, SUM(COALESCE(pc.valor_compras, 0)) AS valor_compras,
         SUM(COALESCE(s.n, 0)) AS n_pix_enviados, SUM(COALESCE(s.v, 0)) AS valor_pix_enviado,
         SUM(COALESCE(r.n, 0)) AS n_pix_recebidos, SUM(COALESCE(r.v, 0)) AS valor_pix_recebido
  FROM accts a LEFT JOIN per_acct_cards pc USING (id_conta) LEFT JOIN sent s USING (id_conta)
       LEFT JOIN recv r USING (id_conta)
  WHERE a.id_cliente IS NOT NULL GROUP BY 1)
SELECT c.id_cliente, CAST(COALESCE(n_contas, 0) AS BIGINT) AS n_contas, CAST(COALESCE(n_cartoes, 0) AS BIGINT) AS n_cartoes,
       CAST(COALESCE(n_compras, 0) AS BIGINT) AS n_compras, CAST(COALESCE(valor_compras, 0) AS DECIMAL(27,4)) AS valor_compras,
       CAST(COALESCE(n_pix_enviados, 0) AS BIGINT) AS n_pix_enviados, CAST(COALESCE(valor_pix_enviado, 0) AS DECIMAL(27,4)) AS valor_pix_enviado,
       CAST(COALESCE(n_pix_recebidos, 0) AS BIGINT) AS n_pix_recebidos, CAST(COALESCE(valor_pix_recebido, 0) AS DECIMAL(27,4)) AS valor_pix_recebido
FROM custs c LEFT JOIN per_cust USING (id_cliente)
