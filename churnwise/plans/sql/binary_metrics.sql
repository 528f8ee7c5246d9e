-- Accuracy, precision, recall and F1 of logged predictions.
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
), m AS (
  SELECT CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM cm)
SELECT accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m
