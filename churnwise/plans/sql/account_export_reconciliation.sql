-- Accounts of the raw export and the account table compared column by column.
WITH names AS (
  SELECT ['gender', 'senior_citizen', 'partner', 'dependents', 'tenure', 'phone_service',
          'multiple_lines', 'internet_service', 'online_security', 'online_backup', 'device_protection',
          'tech_support', 'streaming_tv', 'streaming_movies', 'contract', 'paperless_billing',
          'payment_method', 'monthly_charges', 'total_charges', 'churn'] AS names
), sides AS (
  SELECT 'export' AS side, regexp_replace("customerID", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS customer_id,
         unnest((SELECT names FROM names)) AS name,
         unnest(["gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService", "MultipleLines",
                 "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
                 "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
                 "MonthlyCharges", "TotalCharges", "Churn"]) AS value
  FROM account_raw
  UNION ALL
  SELECT 'table', customer_id, unnest((SELECT names FROM names)),
         unnest([gender::VARCHAR, senior_citizen::VARCHAR, partner::VARCHAR, dependents::VARCHAR,
                 tenure::VARCHAR, phone_service::VARCHAR, multiple_lines::VARCHAR, internet_service::VARCHAR,
                 online_security::VARCHAR, online_backup::VARCHAR, device_protection::VARCHAR,
                 tech_support::VARCHAR, streaming_tv::VARCHAR, streaming_movies::VARCHAR, contract::VARCHAR,
                 paperless_billing::VARCHAR, payment_method::VARCHAR, monthly_charges::VARCHAR,
                 total_charges::VARCHAR, churn::VARCHAR])
  FROM account_db
), lowered AS (
  SELECT side, customer_id, name, lower(regexp_replace(value, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g')) AS t
  FROM sides WHERE customer_id <> ''
), comparable AS (
  SELECT side, customer_id, name,
         CASE WHEN name IN ('tenure', 'monthly_charges', 'total_charges')
              THEN CASE WHEN regexp_matches(t, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?$')
                        THEN round(TRY_CAST(t AS DECIMAL(38,18)), 2)::DECIMAL(38,2)::VARCHAR END
              WHEN t IN ('', 'nan', 'none') THEN NULL
              WHEN name IN ('gender', 'internet_service', 'contract', 'payment_method') THEN t
              WHEN t IN ('true', '1') THEN 'yes'
              WHEN t IN ('false', '0', 'no internet service', 'no phone service') THEN 'no'
              ELSE t END AS v
  FROM lowered
), per_column AS (
  SELECT customer_id, name, count(*) FILTER (WHERE side = 'export') AS export_rows, bool_or(side = 'table') AS stored,
         count(DISTINCT coalesce('=' || v, 'missing')) FILTER (WHERE side = 'export') AS variants,
         count(DISTINCT coalesce('=' || v, 'missing')) AS variants_of_both
  FROM comparable GROUP BY ALL
), per_id AS (
  SELECT customer_id, any_value(export_rows) AS export_rows,
         CASE WHEN any_value(export_rows) = 0 THEN 'missing_in_export' WHEN NOT any_value(stored) THEN 'missing_in_table'
              WHEN max(variants) > 1 THEN 'conflicting' WHEN max(variants_of_both) > 1 THEN 'changed' ELSE 'same' END AS status,
         coalesce(list(name ORDER BY name) FILTER (WHERE variants > 1), []) AS conflicts,
         coalesce(list(name ORDER BY name) FILTER (WHERE variants_of_both > 1), []) AS changes
  FROM per_column GROUP BY customer_id
)
SELECT customer_id, status, export_rows,
       CASE status WHEN 'conflicting' THEN conflicts WHEN 'changed' THEN changes ELSE [] END AS changed_columns
FROM per_id
