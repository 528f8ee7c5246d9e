-- Share of each churn label within each value of each categorical column.
WITH long AS (
SELECT 'gender' AS column_name, gender::VARCHAR AS value, churn FROM account_db WHERE gender IS NOT NULL AND churn IS NOT NULL
UNION ALL
SELECT 'senior_citizen' AS column_name, senior_citizen::VARCHAR AS value, churn FROM account_db WHERE senior_citizen IS NOT NULL AND churn IS NOT NULL
UNION ALL
SELECT 'partner' AS column_name, partner::VARCHAR AS value, churn FROM account_db WHERE partner IS NOT NULL AND churn IS NOT NULL
UNION ALL
SELECT 'dependents' AS column_name, dependents::VARCHAR AS value, churn FROM account_db WHERE dependents IS NOT NULL AND churn IS NOT NULL
UNION ALL
SELECT 'phone_service' AS column_name, phone_service::VARCHAR AS value, churn FROM account_db WHERE phone_service IS NOT NULL AND churn IS NOT NULL
UNION ALL
SELECT 'multiple_lines' AS column_name, multiple_lines::VARCHAR AS value, churn FROM account_db WHERE multiple_lines IS NOT NULL AND churn IS NOT NULL
UNION ALL
SELECT 'internet_service' AS column_name, internet_service::VARCHAR AS value, churn FROM account_db WHERE internet_service IS NOT NULL AND churn IS NOT NULL
UNION ALL
SELECT 'online_security' AS column_name, online_security::VARCHAR AS value, churn FROM account_db WHERE online_security IS NOT NULL AND churn IS NOT NULL
UNION ALL
SELECT 'online_backup' AS column_name, online_backup::VARCHAR AS value, churn FROM account_db WHERE online_backup IS NOT NULL AND churn IS NOT NULL
UNION ALL
SELECT 'device_protection' AS column_name, device_protection::VARCHAR AS value, churn FROM account_db WHERE device_protection IS NOT NULL AND churn IS NOT NULL
UNION ALL
SELECT 'tech_support' AS column_name, tech_support::VARCHAR AS value, churn FROM account_db WHERE tech_support IS NOT NULL AND churn IS NOT NULL
UNION ALL
SELECT 'streaming_tv' AS column_name, streaming_tv::VARCHAR AS value, churn FROM account_db WHERE streaming_tv IS NOT NULL AND churn IS NOT NULL
UNION ALL
SELECT 'streaming_movies' AS column_name, streaming_movies::VARCHAR AS value, churn FROM account_db WHERE streaming_movies IS NOT NULL AND churn IS NOT NULL
UNION ALL
SELECT 'contract' AS column_name, contract::VARCHAR AS value, churn FROM account_db WHERE contract IS NOT NULL AND churn IS NOT NULL
UNION ALL
SELECT 'paperless_billing' AS column_name, paperless_billing::VARCHAR AS value, churn FROM account_db WHERE paperless_billing IS NOT NULL AND churn IS NOT NULL
UNION ALL
SELECT 'payment_method' AS column_name, payment_method::VARCHAR AS value, churn FROM account_db WHERE payment_method IS NOT NULL AND churn IS NOT NULL
), c AS (SELECT column_name, value, churn, count(*) AS n FROM long GROUP BY ALL)
SELECT column_name, value, churn, n::DOUBLE / sum(n) OVER (PARTITION BY column_name, value) AS share FROM c
