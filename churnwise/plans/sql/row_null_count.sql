-- Raw-export rows missing more than one value.
SELECT export_row, "customerID", nulls FROM (SELECT export_row, "customerID", (("customerID" IS NULL)::INTEGER + ("gender" IS NULL)::INTEGER + ("SeniorCitizen" IS NULL)::INTEGER + ("Partner" IS NULL)::INTEGER + ("Dependents" IS NULL)::INTEGER + ("tenure" IS NULL)::INTEGER + ("PhoneService" IS NULL)::INTEGER + ("MultipleLines" IS NULL)::INTEGER + ("InternetService" IS NULL)::INTEGER + ("OnlineSecurity" IS NULL)::INTEGER + ("OnlineBackup" IS NULL)::INTEGER + ("DeviceProtection" IS NULL)::INTEGER + ("TechSupport" IS NULL)::INTEGER + ("StreamingTV" IS NULL)::INTEGER + ("StreamingMovies" IS NULL)::INTEGER + ("Contract" IS NULL)::INTEGER + ("PaperlessBilling" IS NULL)::INTEGER + ("PaymentMethod" IS NULL)::INTEGER + ("MonthlyCharges" IS NULL)::INTEGER + ("TotalCharges" IS NULL)::INTEGER + ("Churn" IS NULL)::INTEGER + ("export_row" IS NULL)::INTEGER)::INTEGER AS nulls FROM account_raw) WHERE nulls > 1
