-- Every distinct value of every raw text column, with its row count.
SELECT 'gender' AS column_name, "gender" AS value, count(*) AS rows FROM account_raw GROUP BY "gender"
UNION ALL
SELECT 'SeniorCitizen' AS column_name, "SeniorCitizen" AS value, count(*) AS rows FROM account_raw GROUP BY "SeniorCitizen"
UNION ALL
SELECT 'Partner' AS column_name, "Partner" AS value, count(*) AS rows FROM account_raw GROUP BY "Partner"
UNION ALL
SELECT 'Dependents' AS column_name, "Dependents" AS value, count(*) AS rows FROM account_raw GROUP BY "Dependents"
UNION ALL
SELECT 'tenure' AS column_name, "tenure" AS value, count(*) AS rows FROM account_raw GROUP BY "tenure"
UNION ALL
SELECT 'PhoneService' AS column_name, "PhoneService" AS value, count(*) AS rows FROM account_raw GROUP BY "PhoneService"
UNION ALL
SELECT 'MultipleLines' AS column_name, "MultipleLines" AS value, count(*) AS rows FROM account_raw GROUP BY "MultipleLines"
UNION ALL
SELECT 'InternetService' AS column_name, "InternetService" AS value, count(*) AS rows FROM account_raw GROUP BY "InternetService"
UNION ALL
SELECT 'OnlineSecurity' AS column_name, "OnlineSecurity" AS value, count(*) AS rows FROM account_raw GROUP BY "OnlineSecurity"
UNION ALL
SELECT 'OnlineBackup' AS column_name, "OnlineBackup" AS value, count(*) AS rows FROM account_raw GROUP BY "OnlineBackup"
UNION ALL
SELECT 'DeviceProtection' AS column_name, "DeviceProtection" AS value, count(*) AS rows FROM account_raw GROUP BY "DeviceProtection"
UNION ALL
SELECT 'TechSupport' AS column_name, "TechSupport" AS value, count(*) AS rows FROM account_raw GROUP BY "TechSupport"
UNION ALL
SELECT 'StreamingTV' AS column_name, "StreamingTV" AS value, count(*) AS rows FROM account_raw GROUP BY "StreamingTV"
UNION ALL
SELECT 'StreamingMovies' AS column_name, "StreamingMovies" AS value, count(*) AS rows FROM account_raw GROUP BY "StreamingMovies"
UNION ALL
SELECT 'Contract' AS column_name, "Contract" AS value, count(*) AS rows FROM account_raw GROUP BY "Contract"
UNION ALL
SELECT 'PaperlessBilling' AS column_name, "PaperlessBilling" AS value, count(*) AS rows FROM account_raw GROUP BY "PaperlessBilling"
UNION ALL
SELECT 'PaymentMethod' AS column_name, "PaymentMethod" AS value, count(*) AS rows FROM account_raw GROUP BY "PaymentMethod"
UNION ALL
SELECT 'MonthlyCharges' AS column_name, "MonthlyCharges" AS value, count(*) AS rows FROM account_raw GROUP BY "MonthlyCharges"
UNION ALL
SELECT 'TotalCharges' AS column_name, "TotalCharges" AS value, count(*) AS rows FROM account_raw GROUP BY "TotalCharges"
UNION ALL
SELECT 'Churn' AS column_name, "Churn" AS value, count(*) AS rows FROM account_raw GROUP BY "Churn"
