-- Churn count and rate per contract value, highest rate first.
SELECT contract, count(*) AS total,
       count(*) FILTER (WHERE churn = 'Yes') AS churned,
       round(100.0 * count(*) FILTER (WHERE churn = 'Yes') / count(*), 2)::DOUBLE AS churn_rate_pct
FROM account_db
GROUP BY contract
ORDER BY churn_rate_pct DESC, contract ASC NULLS FIRST
