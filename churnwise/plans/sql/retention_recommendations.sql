-- Scored, banded accounts and their ordered retention actions.
WITH long AS (
  SELECT * FROM (SELECT customer_id, gender::VARCHAR AS gender, senior_citizen::VARCHAR AS senior_citizen, partner::VARCHAR AS partner, dependents::VARCHAR AS dependents, tenure::VARCHAR AS tenure, phone_service::VARCHAR AS phone_service, multiple_lines::VARCHAR AS multiple_lines, internet_service::VARCHAR AS internet_service, online_security::VARCHAR AS online_security, online_backup::VARCHAR AS online_backup, device_protection::VARCHAR AS device_protection, tech_support::VARCHAR AS tech_support, streaming_tv::VARCHAR AS streaming_tv, streaming_movies::VARCHAR AS streaming_movies, contract::VARCHAR AS contract, paperless_billing::VARCHAR AS paperless_billing, payment_method::VARCHAR AS payment_method, monthly_charges::VARCHAR AS monthly_charges, total_charges::VARCHAR AS total_charges FROM account_db)
  UNPIVOT INCLUDE NULLS (value FOR source_column IN (gender, senior_citizen, partner, dependents, tenure, phone_service, multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies, contract, paperless_billing, payment_method, monthly_charges, total_charges))
), z AS (
  SELECT k.customer_id, s.feature, s.coefficient, s.position,
         CASE WHEN s.kind = 'numeric'
              THEN (coalesce(TRY_CAST(l.value AS DOUBLE), TRY_CAST(s.fill_value AS DOUBLE)) - s.center) / s.scale
              ELSE CASE WHEN coalesce(CASE WHEN regexp_replace(l.value, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('No internet service', 'No phone service') THEN 'No' ELSE regexp_replace(l.value, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') END, s.fill_value) = s.category THEN 1.0 ELSE 0.0 END END AS z
  FROM (SELECT DISTINCT customer_id FROM long) k
  CROSS JOIN (SELECT * FROM linear_scorer WHERE kind <> 'intercept') s
  LEFT JOIN long l ON l.customer_id = k.customer_id AND l.source_column = s.source_column
), logits AS (
  SELECT customer_id, (SELECT sum(coefficient) FROM linear_scorer WHERE kind = 'intercept') + sum(coefficient * z) AS logit
  FROM z GROUP BY customer_id
), scored AS (
  SELECT customer_id, logit, round(1 / (1 + exp(-logit)), 4) AS probability FROM logits
),
b AS (
  SELECT a.*, s.probability, CASE WHEN s.probability >= 0.8 THEN 'Very High' WHEN s.probability >= 0.6 THEN 'High' WHEN s.probability >= 0.4 THEN 'Medium' WHEN s.probability >= 0.2 THEN 'Low' ELSE 'Very Low' END AS risk_level
  FROM account_db a JOIN scored s USING (customer_id)
), f AS (
  SELECT customer_id, probability, risk_level, list_filter([
      CASE WHEN risk_level IN ('Critical', 'Very High', 'High') THEN 'Customer Success Call' END,
      CASE WHEN risk_level IN ('Critical', 'Very High', 'High') THEN 'Offer Discount' END,
      CASE WHEN risk_level IN ('Very High', 'High') AND regexp_replace(contract, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') = 'Month-to-month' THEN 'Upgrade Contract' END,
      CASE WHEN tenure < 12 THEN 'Loyalty Program' END,
      CASE WHEN monthly_charges >= 70 THEN 'Offer Discount' END,
      CASE WHEN regexp_replace(internet_service, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') = 'Fiber optic' AND regexp_replace(tech_support, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') = 'No' THEN 'Free Tech Support' END,
      CASE WHEN regexp_replace(tech_support, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') = 'No' AND risk_level IN ('Critical', 'Very High', 'High') THEN 'Customer Success Call' END,
      CASE WHEN regexp_replace(streaming_tv, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') = 'Yes' OR regexp_replace(streaming_movies, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') = 'Yes' THEN 'Premium Upgrade' END,
      CASE WHEN regexp_replace(paperless_billing, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') = 'Yes' AND regexp_replace(payment_method, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') = 'Electronic check' THEN 'Customer Success Call' END,
      CASE WHEN regexp_replace(contract, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('Month-to-month', 'One year') AND tenure >= 24 THEN 'Upgrade Contract' END
    ], lambda x: x IS NOT NULL) AS fired FROM b
), d AS (SELECT customer_id, probability, risk_level, list_filter(fired, lambda x, i: list_position(fired, x) = i) AS acts FROM f)
SELECT customer_id, probability, risk_level,
       CASE WHEN len(acts) = 0 THEN 'Loyalty Program' ELSE array_to_string(acts, '; ') END AS recommendations
FROM d
