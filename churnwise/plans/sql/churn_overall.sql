-- Accounts, churned accounts and churn rate in percent over the account table.
SELECT count(*) AS total_customers,
       count(*) FILTER (WHERE churn = 'Yes') AS churned,
       round(100.0 * count(*) FILTER (WHERE churn = 'Yes') / nullif(count(*), 0), 2)::DOUBLE AS churn_rate_pct
FROM account_db
