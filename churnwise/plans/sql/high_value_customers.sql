-- Accounts at or above the interpolated 80th percentile of monthly charge.
SELECT customer_id, gender, tenure, monthly_charges, total_charges, contract, churn
FROM account_db
WHERE monthly_charges::DOUBLE >= (SELECT quantile_cont(monthly_charges::DOUBLE, 0.8) FROM account_db)
ORDER BY monthly_charges DESC, customer_id
