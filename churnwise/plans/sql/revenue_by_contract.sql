-- Revenue, revenue lost to churn and churned accounts per contract.
SELECT contract,
       sum(monthly_charges)::DECIMAL(18,2) AS total_revenue,
       coalesce(sum(monthly_charges) FILTER (WHERE churn = 'Yes'), 0)::DECIMAL(18,2) AS revenue_at_risk,
       count(*) FILTER (WHERE churn = 'Yes') AS churned_customers
FROM account_db
GROUP BY contract
ORDER BY revenue_at_risk DESC, contract ASC NULLS FIRST
