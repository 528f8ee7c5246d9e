-- Accounts with online security, tech support and online backup all exactly 'No'.
SELECT customer_id, tenure, monthly_charges, contract, churn
FROM account_db
WHERE online_security = 'No' AND tech_support = 'No' AND online_backup = 'No'
ORDER BY tenure ASC NULLS LAST, customer_id
