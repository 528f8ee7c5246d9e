-- One KPI row from observed labels.
SELECT count(*) AS total_customers,
       count(*) FILTER (WHERE churn = 'Yes') AS total_churned,
       round(100.0 * count(*) FILTER (WHERE churn = 'Yes') / nullif(count(*), 0), 2)::DOUBLE AS churn_rate_pct,
       sum(monthly_charges)::DECIMAL(18,2) AS total_monthly_revenue,
       coalesce(sum(monthly_charges) FILTER (WHERE churn = 'Yes'), 0)::DECIMAL(18,2) AS revenue_at_risk,
       round(avg(tenure::DECIMAL(12,0)), 1)::DOUBLE AS avg_customer_tenure
FROM account_db
