-- New and churned accounts per creation month.
SELECT strftime(created_at, '%Y-%m') AS month,
       count(*) AS new_customers,
       count(*) FILTER (WHERE churn = 'Yes') AS churned
FROM account_db
GROUP BY month
ORDER BY month ASC NULLS LAST
