-- Churn count and rate by senior-citizen flag.
SELECT senior_citizen, count(*) AS total,
       count(*) FILTER (WHERE churn = 'Yes') AS churned,
       round(100.0 * count(*) FILTER (WHERE churn = 'Yes') / count(*), 2)::DOUBLE AS churn_rate_pct
FROM account_db
GROUP BY senior_citizen
