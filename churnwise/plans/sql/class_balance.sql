-- Rows per non-NULL churn label and their share, most common first.
SELECT churn, count(*) AS rows, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM account_db WHERE churn IS NOT NULL
GROUP BY churn
ORDER BY rows DESC, churn
