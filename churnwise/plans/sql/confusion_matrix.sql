-- Confusion counts of logged predictions against observed labels.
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
)
SELECT a.actual::INTEGER AS actual, p.predicted::INTEGER AS predicted,
       (SELECT count(*) FROM pairs WHERE label = a.actual AND prediction = p.predicted) AS rows
FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)
