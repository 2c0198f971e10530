-- Accounts and overdraft limits by account type and status (DuckDB).
WITH accts AS ({silver_accounts})
SELECT tipo_conta, status, COUNT(*) AS n_contas, COUNT(*) FILTER (WHERE cheque_especial_status = 1) AS n_com_cheque_especial,
       CAST(COALESCE(SUM(limite_cheque_especial), 0) AS DECIMAL(27,4)) AS limite_total
FROM accts GROUP BY 1, 2
