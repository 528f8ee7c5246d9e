-- Key, reference and width violations of the account, sign-up and prediction tables.
WITH rules AS (
  SELECT 'account_db' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM account_db
  UNION ALL
  SELECT 'account_db', 'duplicate_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM account_db WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'account_db', 'too_long', count(*) FROM account_db WHERE
    length(customer_id) > 20 OR length(gender) > 10 OR length(partner) > 5 OR length(dependents) > 5
    OR length(phone_service) > 5 OR length(paperless_billing) > 5 OR length(churn) > 5
    OR length(multiple_lines) > 25 OR length(online_security) > 25 OR length(online_backup) > 25
    OR length(device_protection) > 25 OR length(tech_support) > 25 OR length(streaming_tv) > 25
    OR length(streaming_movies) > 25 OR length(internet_service) > 20 OR length(contract) > 20
    OR length(payment_method) > 35
  UNION ALL
  SELECT 'account_signups', 'null_key', count(*) FILTER (WHERE customer_id IS NULL) FROM account_signups
  UNION ALL
  SELECT 'account_signups', 'duplicate_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM account_signups WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'account_signups', 'too_long', count(*) FROM account_signups WHERE
    length(customer_id) > 20 OR length(gender) > 10 OR length(partner) > 5 OR length(dependents) > 5
    OR length(phone_service) > 5 OR length(paperless_billing) > 5 OR length(churn) > 5
    OR length(multiple_lines) > 25 OR length(online_security) > 25 OR length(online_backup) > 25
    OR length(device_protection) > 25 OR length(tech_support) > 25 OR length(streaming_tv) > 25
    OR length(streaming_movies) > 25 OR length(internet_service) > 20 OR length(contract) > 20
    OR length(payment_method) > 35
  UNION ALL
  SELECT 'score_log', 'orphan', count(*) FROM score_log p
    WHERE p.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM account_db c WHERE c.customer_id = p.customer_id)
  UNION ALL
  SELECT 'score_log', 'too_long', count(*) FROM score_log WHERE
    length(customer_id) > 20 OR length(prediction_label) > 10 OR length(risk_level) > 20
)
SELECT table_name, rule, violations::BIGINT AS violations FROM rules WHERE violations > 0
