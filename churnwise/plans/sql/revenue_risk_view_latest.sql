-- Accounts, charges and mean probability per band of the latest predictions.
WITH latest AS (
  SELECT * FROM score_log WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY predicted_at DESC, prediction_id DESC) = 1)
SELECT p.risk_level, count(*) AS customer_count,
       CAST(sum(c.monthly_charges) AS DECIMAL(18,2)) AS monthly_revenue_at_risk,
       round(100.0 * CAST(sum(p.probability) AS DOUBLE) / count(p.probability), 2) AS avg_churn_prob_pct
FROM latest p JOIN account_db c ON c.customer_id = p.customer_id
GROUP BY p.risk_level
