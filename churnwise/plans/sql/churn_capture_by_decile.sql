-- Churners reached per tenth of labelled accounts, riskiest first.
WITH latest AS (
  SELECT customer_id, probability FROM score_log WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY predicted_at DESC, prediction_id DESC) = 1
), ranked AS (
  SELECT churn, row_number() OVER (ORDER BY probability DESC, customer_id) AS r, count(*) OVER () AS n
  FROM account_db JOIN latest USING (customer_id) WHERE churn IN ('Yes', 'No') AND probability IS NOT NULL
), deciles AS (
  SELECT ((10 * r + n - 1) // n)::INTEGER AS decile, count(*) AS accounts, count(*) FILTER (WHERE churn = 'Yes') AS churned
  FROM ranked GROUP BY 1
)
SELECT decile, accounts, churned, churned / accounts AS churn_rate,
       churned / accounts / nullif(sum(churned) OVER () / sum(accounts) OVER (), 0) AS lift,
       sum(churned) OVER (ORDER BY decile) / nullif(sum(churned) OVER (), 0) AS captured
FROM deciles
