-- Codes 0..k-1 by sorted distinct value for thirteen Yes/No-style columns, long form.
WITH long AS (
  SELECT customer_id, column_name, value FROM account_db
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (partner, dependents, phone_service, multiple_lines,
    online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies,
    paperless_billing, churn, gender))
), codes AS (
  SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code
  FROM (SELECT DISTINCT column_name, value FROM long WHERE value IS NOT NULL)
)
SELECT l.customer_id, l.column_name, c.code
FROM long l LEFT JOIN codes c ON c.column_name = l.column_name AND c.value = l.value
