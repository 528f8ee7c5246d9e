-- NULL count and share of every raw-export column, most missing first.
SELECT * FROM (
SELECT 'customerID' AS column_name, count(*) FILTER (WHERE "customerID" IS NULL) AS null_count, count(*) FILTER (WHERE "customerID" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'gender' AS column_name, count(*) FILTER (WHERE "gender" IS NULL) AS null_count, count(*) FILTER (WHERE "gender" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'SeniorCitizen' AS column_name, count(*) FILTER (WHERE "SeniorCitizen" IS NULL) AS null_count, count(*) FILTER (WHERE "SeniorCitizen" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'Partner' AS column_name, count(*) FILTER (WHERE "Partner" IS NULL) AS null_count, count(*) FILTER (WHERE "Partner" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'Dependents' AS column_name, count(*) FILTER (WHERE "Dependents" IS NULL) AS null_count, count(*) FILTER (WHERE "Dependents" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'tenure' AS column_name, count(*) FILTER (WHERE "tenure" IS NULL) AS null_count, count(*) FILTER (WHERE "tenure" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'PhoneService' AS column_name, count(*) FILTER (WHERE "PhoneService" IS NULL) AS null_count, count(*) FILTER (WHERE "PhoneService" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'MultipleLines' AS column_name, count(*) FILTER (WHERE "MultipleLines" IS NULL) AS null_count, count(*) FILTER (WHERE "MultipleLines" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'InternetService' AS column_name, count(*) FILTER (WHERE "InternetService" IS NULL) AS null_count, count(*) FILTER (WHERE "InternetService" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'OnlineSecurity' AS column_name, count(*) FILTER (WHERE "OnlineSecurity" IS NULL) AS null_count, count(*) FILTER (WHERE "OnlineSecurity" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'OnlineBackup' AS column_name, count(*) FILTER (WHERE "OnlineBackup" IS NULL) AS null_count, count(*) FILTER (WHERE "OnlineBackup" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'DeviceProtection' AS column_name, count(*) FILTER (WHERE "DeviceProtection" IS NULL) AS null_count, count(*) FILTER (WHERE "DeviceProtection" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'TechSupport' AS column_name, count(*) FILTER (WHERE "TechSupport" IS NULL) AS null_count, count(*) FILTER (WHERE "TechSupport" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'StreamingTV' AS column_name, count(*) FILTER (WHERE "StreamingTV" IS NULL) AS null_count, count(*) FILTER (WHERE "StreamingTV" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'StreamingMovies' AS column_name, count(*) FILTER (WHERE "StreamingMovies" IS NULL) AS null_count, count(*) FILTER (WHERE "StreamingMovies" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'Contract' AS column_name, count(*) FILTER (WHERE "Contract" IS NULL) AS null_count, count(*) FILTER (WHERE "Contract" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'PaperlessBilling' AS column_name, count(*) FILTER (WHERE "PaperlessBilling" IS NULL) AS null_count, count(*) FILTER (WHERE "PaperlessBilling" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'PaymentMethod' AS column_name, count(*) FILTER (WHERE "PaymentMethod" IS NULL) AS null_count, count(*) FILTER (WHERE "PaymentMethod" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'MonthlyCharges' AS column_name, count(*) FILTER (WHERE "MonthlyCharges" IS NULL) AS null_count, count(*) FILTER (WHERE "MonthlyCharges" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'TotalCharges' AS column_name, count(*) FILTER (WHERE "TotalCharges" IS NULL) AS null_count, count(*) FILTER (WHERE "TotalCharges" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'Churn' AS column_name, count(*) FILTER (WHERE "Churn" IS NULL) AS null_count, count(*) FILTER (WHERE "Churn" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
UNION ALL
SELECT 'export_row' AS column_name, count(*) FILTER (WHERE "export_row" IS NULL) AS null_count, count(*) FILTER (WHERE "export_row" IS NULL)::DOUBLE / nullif(count(*), 0) AS null_fraction FROM account_raw
) ORDER BY null_count DESC, column_name
