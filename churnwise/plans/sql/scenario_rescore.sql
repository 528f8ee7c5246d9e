-- Every account under every what-if scenario: baseline and scenario probability and the change.
WITH edited AS (
  SELECT a.customer_id, o.scenario_id, a.gender, a.senior_citizen, a.partner, a.dependents, coalesce(o.tenure, a.tenure) AS tenure, a.phone_service, a.multiple_lines, coalesce(o.internet_service, a.internet_service) AS internet_service, coalesce(o.online_security, a.online_security) AS online_security, a.online_backup, a.device_protection, coalesce(o.tech_support, a.tech_support) AS tech_support, coalesce(o.streaming_tv, a.streaming_tv) AS streaming_tv, a.streaming_movies, coalesce(o.contract, a.contract) AS contract, coalesce(o.paperless_billing, a.paperless_billing) AS paperless_billing, coalesce(o.payment_method, a.payment_method) AS payment_method, coalesce(o.monthly_charges, a.monthly_charges) AS monthly_charges, a.total_charges
  FROM account_db a CROSS JOIN scenario_overrides o
), base_in AS (SELECT * FROM account_db),
long AS (
  SELECT * FROM (SELECT customer_id, scenario_id, gender::VARCHAR AS gender, senior_citizen::VARCHAR AS senior_citizen, partner::VARCHAR AS partner, dependents::VARCHAR AS dependents, tenure::VARCHAR AS tenure, phone_service::VARCHAR AS phone_service, multiple_lines::VARCHAR AS multiple_lines, internet_service::VARCHAR AS internet_service, online_security::VARCHAR AS online_security, online_backup::VARCHAR AS online_backup, device_protection::VARCHAR AS device_protection, tech_support::VARCHAR AS tech_support, streaming_tv::VARCHAR AS streaming_tv, streaming_movies::VARCHAR AS streaming_movies, contract::VARCHAR AS contract, paperless_billing::VARCHAR AS paperless_billing, payment_method::VARCHAR AS payment_method, monthly_charges::VARCHAR AS monthly_charges, total_charges::VARCHAR AS total_charges FROM edited)
  UNPIVOT INCLUDE NULLS (value FOR source_column IN (gender, senior_citizen, partner, dependents, tenure, phone_service, multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies, contract, paperless_billing, payment_method, monthly_charges, total_charges))
), z AS (
  SELECT k.customer_id, k.scenario_id, s.feature, s.coefficient, s.position,
         CASE WHEN s.kind = 'numeric'
              THEN (coalesce(TRY_CAST(l.value AS DOUBLE), TRY_CAST(s.fill_value AS DOUBLE)) - s.center) / s.scale
              ELSE CASE WHEN coalesce(CASE WHEN regexp_replace(l.value, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('No internet service', 'No phone service') THEN 'No' ELSE regexp_replace(l.value, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') END, s.fill_value) = s.category THEN 1.0 ELSE 0.0 END END AS z
  FROM (SELECT DISTINCT customer_id, scenario_id FROM long) k
  CROSS JOIN (SELECT * FROM linear_scorer WHERE kind <> 'intercept') s
  LEFT JOIN long l ON l.customer_id = k.customer_id AND l.scenario_id = k.scenario_id AND l.source_column = s.source_column
), logits AS (
  SELECT customer_id, scenario_id, (SELECT sum(coefficient) FROM linear_scorer WHERE kind = 'intercept') + sum(coefficient * z) AS logit
  FROM z GROUP BY customer_id, scenario_id
), scored AS (
  SELECT customer_id, scenario_id, logit, round(1 / (1 + exp(-logit)), 4) AS probability FROM logits
),
base AS (
  SELECT customer_id, probability AS baseline_probability FROM scored WHERE scenario_id = 1
)
SELECT s.customer_id, s.scenario_id, b.baseline_probability, s.probability,
       s.probability - b.baseline_probability AS delta, CASE WHEN s.probability >= 0.8 THEN 'Very High' WHEN s.probability >= 0.6 THEN 'High' WHEN s.probability >= 0.4 THEN 'Medium' WHEN s.probability >= 0.2 THEN 'Low' ELSE 'Very Low' END AS risk_level
FROM scored s JOIN base b USING (customer_id)
