-- Executive KPI record over priced accounts.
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
SELECT count(*) AS total_customers, count(*) FILTER (WHERE probability < 0.5) AS active_customers,
       count(*) FILTER (WHERE probability >= 0.5) AS churn_customers,
       round_even(sum(monthly_charges), 2)::DOUBLE AS monthly_revenue, round_even(sum(risk), 2)::DOUBLE AS total_revenue_risk,
       round_even(avg(clv), 2)::DOUBLE AS average_clv, round_even(sum(risk - cost), 2)::DOUBLE AS expected_revenue_saved
FROM money
