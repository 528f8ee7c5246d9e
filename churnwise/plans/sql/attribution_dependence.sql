-- Tenure value against its contribution across every account.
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
means AS (SELECT feature, avg(z) AS mz FROM z GROUP BY feature),
base AS (SELECT (SELECT sum(coefficient) FROM linear_scorer WHERE kind = 'intercept')
                + sum(s.coefficient * m.mz) AS base_value
         FROM means m JOIN linear_scorer s USING (feature)),
phi AS (
  SELECT z.customer_id, z.feature, z.position, z.z AS value, z.coefficient * (z.z - m.mz) AS attribution, b.base_value
  FROM z JOIN means m USING (feature), base b
)
SELECT customer_id, feature, value, attribution FROM phi WHERE feature = 'numeric__tenure'
