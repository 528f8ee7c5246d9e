-- Mean monthly charge, total charge and tenure per churn label.
SELECT churn, count(*) AS customers,
       round(avg(monthly_charges), 2)::DOUBLE AS avg_monthly,
       round(avg(total_charges), 2)::DOUBLE AS avg_total,
       round(avg(tenure::DECIMAL(12,0)), 1)::DOUBLE AS avg_tenure
FROM account_db
GROUP BY churn
