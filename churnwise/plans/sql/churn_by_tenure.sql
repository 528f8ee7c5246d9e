-- Churn count and rate per tenure group; NULL and negative tenure fall in the last group.
SELECT tenure_group, count(*) AS total,
       count(*) FILTER (WHERE churn = 'Yes') AS churned,
       round(100.0 * count(*) FILTER (WHERE churn = 'Yes') / count(*), 2)::DOUBLE AS churn_rate_pct
FROM (
  SELECT churn,
         CASE WHEN tenure BETWEEN 0 AND 12 THEN '0-1 Year'
              WHEN tenure BETWEEN 13 AND 24 THEN '1-2 Years'
              WHEN tenure BETWEEN 25 AND 48 THEN '2-4 Years'
              ELSE '4+ Years' END AS tenure_group
  FROM account_db)
GROUP BY tenure_group
ORDER BY churn_rate_pct DESC, tenure_group
