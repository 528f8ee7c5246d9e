-- Per-class precision, recall, F1 and support with accuracy, macro and weighted rows.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY predicted_at DESC, prediction_id DESC) AS rn
    FROM score_log WHERE customer_id IS NOT NULL) WHERE rn = 1
),
pairs AS (
  SELECT (a.churn = 'Yes')::INTEGER AS label, l.probability::DOUBLE AS score,
         (l.probability >= 0.5)::INTEGER AS prediction
  FROM account_db a JOIN latest l USING (customer_id)
  WHERE a.churn IN ('Yes', 'No') AND l.probability IS NOT NULL
), cm AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1)::DOUBLE AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0)::DOUBLE AS tn,
         count(*) FILTER (WHERE label = 1 AND prediction = 0)::DOUBLE AS fn,
         count(*)::DOUBLE AS n
  FROM pairs
), c AS (
  SELECT *,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0
  FROM cm
), f AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
            CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
            tp + fn AS s1, tn + fp AS s0, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS acc
  FROM c
)
SELECT '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, n::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0 END,
  CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0 END, CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0 END, n::BIGINT FROM f
