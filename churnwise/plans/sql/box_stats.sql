-- Quartiles, 1.5-IQR whiskers and outlier counts per column, overall and per churn label.
WITH long AS (
SELECT 'tenure' AS column_name, 'all' AS churn_group, tenure::DOUBLE AS value FROM account_db WHERE tenure IS NOT NULL
UNION ALL
SELECT 'tenure' AS column_name, churn AS churn_group, tenure::DOUBLE AS value FROM account_db WHERE tenure IS NOT NULL AND churn IS NOT NULL
UNION ALL
SELECT 'monthly_charges' AS column_name, 'all' AS churn_group, monthly_charges::DOUBLE AS value FROM account_db WHERE monthly_charges IS NOT NULL
UNION ALL
SELECT 'monthly_charges' AS column_name, churn AS churn_group, monthly_charges::DOUBLE AS value FROM account_db WHERE monthly_charges IS NOT NULL AND churn IS NOT NULL
UNION ALL
SELECT 'total_charges' AS column_name, 'all' AS churn_group, total_charges::DOUBLE AS value FROM account_db WHERE total_charges IS NOT NULL
UNION ALL
SELECT 'total_charges' AS column_name, churn AS churn_group, total_charges::DOUBLE AS value FROM account_db WHERE total_charges IS NOT NULL AND churn IS NOT NULL
), q AS (
  SELECT column_name, churn_group, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY ALL
)
SELECT q.column_name, q.churn_group, q1, median, q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM long JOIN q USING (column_name, churn_group)
GROUP BY q.column_name, q.churn_group, q1, median, q3
