-- Accounts receiving each retention action, most frequent first.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY predicted_at DESC, prediction_id DESC) AS rn
    FROM score_log WHERE customer_id IS NOT NULL) WHERE rn = 1
),
b AS (
  SELECT a.*, coalesce(CASE WHEN regexp_replace(l.risk_level, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') <> '' THEN regexp_replace(l.risk_level, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') END, CASE WHEN l.probability IS NOT NULL THEN CASE WHEN l.probability >= 0.8 THEN 'Very High' WHEN l.probability >= 0.6 THEN 'High' WHEN l.probability >= 0.4 THEN 'Medium' WHEN l.probability >= 0.2 THEN 'Low' ELSE 'Very Low' END END, 'Unknown') AS band
  FROM account_db a JOIN latest l USING (customer_id)
), f AS (SELECT customer_id, band, list_filter([
      CASE WHEN band IN ('Critical', 'Very High', 'High') THEN 'Customer Success Call' END,
      CASE WHEN band IN ('Critical', 'Very High', 'High') THEN 'Offer Discount' END,
      CASE WHEN band IN ('Very High', 'High') AND regexp_replace(contract, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') = 'Month-to-month' THEN 'Upgrade Contract' END,
      CASE WHEN tenure < 12 THEN 'Loyalty Program' END,
      CASE WHEN monthly_charges >= 70 THEN 'Offer Discount' END,
      CASE WHEN regexp_replace(internet_service, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') = 'Fiber optic' AND regexp_replace(tech_support, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') = 'No' THEN 'Free Tech Support' END,
      CASE WHEN regexp_replace(tech_support, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') = 'No' AND band IN ('Critical', 'Very High', 'High') THEN 'Customer Success Call' END,
      CASE WHEN regexp_replace(streaming_tv, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') = 'Yes' OR regexp_replace(streaming_movies, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') = 'Yes' THEN 'Premium Upgrade' END,
      CASE WHEN regexp_replace(paperless_billing, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') = 'Yes' AND regexp_replace(payment_method, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') = 'Electronic check' THEN 'Customer Success Call' END,
      CASE WHEN regexp_replace(contract, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g') IN ('Month-to-month', 'One year') AND tenure >= 24 THEN 'Upgrade Contract' END
    ], lambda x: x IS NOT NULL) AS fired FROM b),
d AS (SELECT CASE WHEN len(fired) = 0 THEN ['Loyalty Program'] ELSE list_filter(fired, lambda x, i: list_position(fired, x) = i) END AS acts FROM f)
SELECT recommendation, count(*) AS count FROM (SELECT unnest(acts) AS recommendation FROM d)
GROUP BY recommendation ORDER BY count DESC, recommendation
