-- Revenue lost to churn and churned accounts per internet service.
SELECT internet_service,
       coalesce(sum(monthly_charges) FILTER (WHERE churn = 'Yes'), 0)::DECIMAL(18,2) AS revenue_at_risk,
       count(*) FILTER (WHERE churn = 'Yes') AS churned_count
FROM account_db
GROUP BY internet_service
ORDER BY revenue_at_risk DESC, internet_service ASC NULLS FIRST
