-- Churn count and rate per internet_service value, highest rate first.
SELECT internet_service, count(*) AS total,
       count(*) FILTER (WHERE churn = 'Yes') AS churned,
       round(100.0 * count(*) FILTER (WHERE churn = 'Yes') / count(*), 2)::DOUBLE AS churn_rate_pct
FROM account_db
GROUP BY internet_service
ORDER BY churn_rate_pct DESC, internet_service ASC NULLS FIRST
