-- Accounts, mean monthly charge and mean tenure per gender.
SELECT gender, count(*) AS total,
       round(avg(monthly_charges), 2)::DOUBLE AS avg_monthly_charges,
       round(avg(tenure::DECIMAL(12,0)), 1)::DOUBLE AS avg_tenure_months
FROM account_db
GROUP BY gender
