-- One scored result per distinct request: parsed body, request defaults for absent keys,
-- linear score and band; unparseable bodies are left out.
WITH req AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM score_requests)
  WHERE rn = 1 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), inp AS (
  SELECT request_id, customer_id,
    regexp_replace(CASE WHEN list_contains(json_keys(payload), 'gender') THEN json_extract_string(payload, '$."gender"') ELSE 'Male' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS gender,
    (CASE WHEN regexp_matches(regexp_replace(CASE WHEN list_contains(json_keys(payload), 'SeniorCitizen') THEN json_extract_string(payload, '$."SeniorCitizen"') ELSE '0' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CASE WHEN list_contains(json_keys(payload), 'SeniorCitizen') THEN json_extract_string(payload, '$."SeniorCitizen"') ELSE '0' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END)::BIGINT::VARCHAR AS senior_citizen,
    regexp_replace(CASE WHEN list_contains(json_keys(payload), 'Partner') THEN json_extract_string(payload, '$."Partner"') ELSE 'No' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS partner,
    regexp_replace(CASE WHEN list_contains(json_keys(payload), 'Dependents') THEN json_extract_string(payload, '$."Dependents"') ELSE 'No' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS dependents,
    CASE WHEN regexp_matches(regexp_replace(CASE WHEN list_contains(json_keys(payload), 'tenure') THEN json_extract_string(payload, '$."tenure"') ELSE '12' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CASE WHEN list_contains(json_keys(payload), 'tenure') THEN json_extract_string(payload, '$."tenure"') ELSE '12' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END AS tenure,
    regexp_replace(CASE WHEN list_contains(json_keys(payload), 'PhoneService') THEN json_extract_string(payload, '$."PhoneService"') ELSE 'Yes' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS phone_service,
    regexp_replace(CASE WHEN list_contains(json_keys(payload), 'MultipleLines') THEN json_extract_string(payload, '$."MultipleLines"') ELSE 'No' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS multiple_lines,
    regexp_replace(CASE WHEN list_contains(json_keys(payload), 'InternetService') THEN json_extract_string(payload, '$."InternetService"') ELSE 'Fiber optic' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS internet_service,
    regexp_replace(CASE WHEN list_contains(json_keys(payload), 'OnlineSecurity') THEN json_extract_string(payload, '$."OnlineSecurity"') ELSE 'No' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS online_security,
    regexp_replace(CASE WHEN list_contains(json_keys(payload), 'OnlineBackup') THEN json_extract_string(payload, '$."OnlineBackup"') ELSE 'No' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS online_backup,
    regexp_replace(CASE WHEN list_contains(json_keys(payload), 'DeviceProtection') THEN json_extract_string(payload, '$."DeviceProtection"') ELSE 'No' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS device_protection,
    regexp_replace(CASE WHEN list_contains(json_keys(payload), 'TechSupport') THEN json_extract_string(payload, '$."TechSupport"') ELSE 'No' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS tech_support,
    regexp_replace(CASE WHEN list_contains(json_keys(payload), 'StreamingTV') THEN json_extract_string(payload, '$."StreamingTV"') ELSE 'No' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS streaming_tv,
    regexp_replace(CASE WHEN list_contains(json_keys(payload), 'StreamingMovies') THEN json_extract_string(payload, '$."StreamingMovies"') ELSE 'No' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS streaming_movies,
    regexp_replace(CASE WHEN list_contains(json_keys(payload), 'Contract') THEN json_extract_string(payload, '$."Contract"') ELSE 'Month-to-month' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS contract,
    regexp_replace(CASE WHEN list_contains(json_keys(payload), 'PaperlessBilling') THEN json_extract_string(payload, '$."PaperlessBilling"') ELSE 'Yes' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS paperless_billing,
    regexp_replace(CASE WHEN list_contains(json_keys(payload), 'PaymentMethod') THEN json_extract_string(payload, '$."PaymentMethod"') ELSE 'Electronic check' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS payment_method,
    CASE WHEN regexp_matches(regexp_replace(CASE WHEN list_contains(json_keys(payload), 'MonthlyCharges') THEN json_extract_string(payload, '$."MonthlyCharges"') ELSE '70.0' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CASE WHEN list_contains(json_keys(payload), 'MonthlyCharges') THEN json_extract_string(payload, '$."MonthlyCharges"') ELSE '70.0' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END AS monthly_charges,
    CASE WHEN regexp_matches(regexp_replace(CASE WHEN list_contains(json_keys(payload), 'TotalCharges') THEN json_extract_string(payload, '$."TotalCharges"') ELSE '840.0' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CASE WHEN list_contains(json_keys(payload), 'TotalCharges') THEN json_extract_string(payload, '$."TotalCharges"') ELSE '840.0' END, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END AS total_charges
  FROM req
), long AS (
  SELECT * FROM (SELECT request_id, gender::VARCHAR AS gender, senior_citizen::VARCHAR AS senior_citizen, partner::VARCHAR AS partner, dependents::VARCHAR AS dependents, tenure::VARCHAR AS tenure, phone_service::VARCHAR AS phone_service, multiple_lines::VARCHAR AS multiple_lines, internet_service::VARCHAR AS internet_service, online_security::VARCHAR AS online_security, online_backup::VARCHAR AS online_backup, device_protection::VARCHAR AS device_protection, tech_support::VARCHAR AS tech_support, streaming_tv::VARCHAR AS streaming_tv, streaming_movies::VARCHAR AS streaming_movies, contract::VARCHAR AS contract, paperless_billing::VARCHAR AS paperless_billing, payment_method::VARCHAR AS payment_method, monthly_charges::VARCHAR AS monthly_charges, total_charges::VARCHAR AS total_charges FROM inp)
  UNPIVOT INCLUDE NULLS (value FOR source_column IN (gender, senior_citizen, partner, dependents, tenure, phone_service, multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies, contract, paperless_billing, payment_method, monthly_charges, total_charges))
), z AS (
  SELECT k.request_id, s.coefficient,
         CASE WHEN s.kind = 'numeric'
              THEN (coalesce(TRY_CAST(l.value AS DOUBLE), TRY_CAST(s.fill_value AS DOUBLE)) - s.center) / s.scale
              ELSE CASE WHEN coalesce(CASE WHEN regexp_replace(l.value, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('No internet service', 'No phone service') THEN 'No' ELSE regexp_replace(l.value, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') END, s.fill_value) = s.category THEN 1.0 ELSE 0.0 END END AS z
  FROM (SELECT DISTINCT request_id FROM long) k
  CROSS JOIN (SELECT * FROM linear_scorer WHERE kind <> 'intercept') s
  LEFT JOIN long l ON l.request_id = k.request_id AND l.source_column = s.source_column
), scored AS (
  SELECT request_id, round(1 / (1 + exp(-((SELECT sum(coefficient) FROM linear_scorer WHERE kind = 'intercept')
                                           + sum(coefficient * z)))), 4) AS probability
  FROM z GROUP BY request_id
)
SELECT i.request_id, i.customer_id, (probability >= 0.5)::INTEGER AS prediction,
       CASE WHEN probability >= 0.5 THEN 'Churn likely' ELSE 'Churn unlikely' END AS prediction_label,
       probability, CASE WHEN probability >= 0.8 THEN 'Very High' WHEN probability >= 0.6 THEN 'High' WHEN probability >= 0.4 THEN 'Medium' WHEN probability >= 0.2 THEN 'Low' ELSE 'Very Low' END AS risk_level
FROM inp i JOIN scored s USING (request_id)
