-- Revenue at risk per probability band (top band Critical).
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY predicted_at DESC, prediction_id DESC) AS rn
    FROM score_log WHERE customer_id IS NOT NULL) WHERE rn = 1
),
priced AS (
  SELECT a.customer_id, a.monthly_charges, a.tenure, l.probability,
         CASE a.churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS actual_churn,
         (a.monthly_charges * a.tenure)::DECIMAL(20,4) AS clv
  FROM account_db a JOIN latest l USING (customer_id)
  WHERE l.probability IS NOT NULL
), money AS (
  SELECT *, (clv * probability)::DECIMAL(26,8) AS risk,
         (0.25 * clv * probability)::DECIMAL(28,10) AS cost
  FROM priced
)
SELECT CASE WHEN probability >= 0.8 THEN 'Critical' WHEN probability >= 0.6 THEN 'High' WHEN probability >= 0.4 THEN 'Medium' WHEN probability >= 0.2 THEN 'Low' ELSE 'Very Low' END AS risk_level, count(*) AS customers, sum(risk)::DOUBLE AS revenue_risk,
       avg(clv)::DOUBLE AS avg_clv, avg(probability)::DOUBLE AS avg_probability
FROM money GROUP BY 1
