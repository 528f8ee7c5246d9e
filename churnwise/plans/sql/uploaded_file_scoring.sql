-- Every raw export row scored as is with the linear scorer, all input columns kept.
WITH inp AS (
  SELECT export_row,
    regexp_replace("gender", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS gender,
    CASE WHEN regexp_replace("SeniorCitizen", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('True', '1') THEN '1' WHEN regexp_replace("SeniorCitizen", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('False', '0') THEN '0' END AS senior_citizen,
    CASE WHEN regexp_replace("Partner", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('True', '1') THEN 'Yes' WHEN regexp_replace("Partner", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('False', '0', 'No internet service', 'No phone service') THEN 'No' ELSE regexp_replace("Partner", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') END AS partner,
    CASE WHEN regexp_replace("Dependents", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('True', '1') THEN 'Yes' WHEN regexp_replace("Dependents", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('False', '0', 'No internet service', 'No phone service') THEN 'No' ELSE regexp_replace("Dependents", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') END AS dependents,
    CASE WHEN regexp_matches(regexp_replace("tenure", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace("tenure", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END AS tenure,
    CASE WHEN regexp_replace("PhoneService", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('True', '1') THEN 'Yes' WHEN regexp_replace("PhoneService", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('False', '0', 'No internet service', 'No phone service') THEN 'No' ELSE regexp_replace("PhoneService", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') END AS phone_service,
    CASE WHEN regexp_replace("MultipleLines", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('True', '1') THEN 'Yes' WHEN regexp_replace("MultipleLines", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('False', '0', 'No internet service', 'No phone service') THEN 'No' ELSE regexp_replace("MultipleLines", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') END AS multiple_lines,
    regexp_replace("InternetService", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS internet_service,
    CASE WHEN regexp_replace("OnlineSecurity", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('True', '1') THEN 'Yes' WHEN regexp_replace("OnlineSecurity", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('False', '0', 'No internet service', 'No phone service') THEN 'No' ELSE regexp_replace("OnlineSecurity", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') END AS online_security,
    CASE WHEN regexp_replace("OnlineBackup", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('True', '1') THEN 'Yes' WHEN regexp_replace("OnlineBackup", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('False', '0', 'No internet service', 'No phone service') THEN 'No' ELSE regexp_replace("OnlineBackup", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') END AS online_backup,
    CASE WHEN regexp_replace("DeviceProtection", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('True', '1') THEN 'Yes' WHEN regexp_replace("DeviceProtection", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('False', '0', 'No internet service', 'No phone service') THEN 'No' ELSE regexp_replace("DeviceProtection", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') END AS device_protection,
    CASE WHEN regexp_replace("TechSupport", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('True', '1') THEN 'Yes' WHEN regexp_replace("TechSupport", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('False', '0', 'No internet service', 'No phone service') THEN 'No' ELSE regexp_replace("TechSupport", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') END AS tech_support,
    CASE WHEN regexp_replace("StreamingTV", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('True', '1') THEN 'Yes' WHEN regexp_replace("StreamingTV", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('False', '0', 'No internet service', 'No phone service') THEN 'No' ELSE regexp_replace("StreamingTV", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') END AS streaming_tv,
    CASE WHEN regexp_replace("StreamingMovies", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('True', '1') THEN 'Yes' WHEN regexp_replace("StreamingMovies", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('False', '0', 'No internet service', 'No phone service') THEN 'No' ELSE regexp_replace("StreamingMovies", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') END AS streaming_movies,
    regexp_replace("Contract", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS contract,
    CASE WHEN regexp_replace("PaperlessBilling", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('True', '1') THEN 'Yes' WHEN regexp_replace("PaperlessBilling", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('False', '0', 'No internet service', 'No phone service') THEN 'No' ELSE regexp_replace("PaperlessBilling", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') END AS paperless_billing,
    regexp_replace("PaymentMethod", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS payment_method,
    CASE WHEN regexp_matches(regexp_replace("MonthlyCharges", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace("MonthlyCharges", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END AS monthly_charges,
    CASE WHEN regexp_matches(regexp_replace("TotalCharges", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace("TotalCharges", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END AS total_charges
  FROM (SELECT DISTINCT * FROM account_raw)
), long AS (
  SELECT * FROM (SELECT export_row, gender::VARCHAR AS gender, senior_citizen::VARCHAR AS senior_citizen, partner::VARCHAR AS partner, dependents::VARCHAR AS dependents, tenure::VARCHAR AS tenure, phone_service::VARCHAR AS phone_service, multiple_lines::VARCHAR AS multiple_lines, internet_service::VARCHAR AS internet_service, online_security::VARCHAR AS online_security, online_backup::VARCHAR AS online_backup, device_protection::VARCHAR AS device_protection, tech_support::VARCHAR AS tech_support, streaming_tv::VARCHAR AS streaming_tv, streaming_movies::VARCHAR AS streaming_movies, contract::VARCHAR AS contract, paperless_billing::VARCHAR AS paperless_billing, payment_method::VARCHAR AS payment_method, monthly_charges::VARCHAR AS monthly_charges, total_charges::VARCHAR AS total_charges FROM inp)
  UNPIVOT INCLUDE NULLS (value FOR source_column IN (gender, senior_citizen, partner, dependents, tenure, phone_service, multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies, contract, paperless_billing, payment_method, monthly_charges, total_charges))
), z AS (
  SELECT k.export_row, s.coefficient,
         CASE WHEN s.kind = 'numeric'
              THEN (coalesce(TRY_CAST(l.value AS DOUBLE), TRY_CAST(s.fill_value AS DOUBLE)) - s.center) / s.scale
              ELSE CASE WHEN coalesce(CASE WHEN regexp_replace(l.value, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('No internet service', 'No phone service') THEN 'No' ELSE regexp_replace(l.value, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') END, s.fill_value) = s.category THEN 1.0 ELSE 0.0 END END AS z
  FROM (SELECT DISTINCT export_row FROM long) k
  CROSS JOIN (SELECT * FROM linear_scorer WHERE kind <> 'intercept') s
  LEFT JOIN long l ON l.export_row = k.export_row AND l.source_column = s.source_column
), scored AS (
  SELECT export_row, round(1 / (1 + exp(-((SELECT sum(coefficient) FROM linear_scorer WHERE kind = 'intercept')
                                           + sum(coefficient * z)))), 4) AS probability
  FROM z GROUP BY export_row
)
SELECT r.*, (s.probability >= 0.5)::INTEGER AS prediction, s.probability, CASE WHEN s.probability >= 0.8 THEN 'Very High' WHEN s.probability >= 0.6 THEN 'High' WHEN s.probability >= 0.4 THEN 'Medium' WHEN s.probability >= 0.2 THEN 'Low' ELSE 'Very Low' END AS risk_level
FROM account_raw r JOIN scored s USING (export_row)
