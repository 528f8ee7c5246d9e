-- Total monthly revenue, the part lost to churn and that part in percent.
WITH t AS (
  SELECT sum(monthly_charges) AS total,
         coalesce(sum(monthly_charges) FILTER (WHERE churn = 'Yes'), 0) AS lost
  FROM account_db)
SELECT round(total, 2)::DECIMAL(18,2) AS total_monthly_revenue,
       round(lost, 2)::DECIMAL(18,2) AS revenue_lost_to_churn,
       round(100.0 * lost / nullif(total, 0), 2)::DOUBLE AS revenue_loss_pct
FROM t
