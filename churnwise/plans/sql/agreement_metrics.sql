-- Matthews correlation and Cohen's kappa of logged predictions.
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
), k AS (
  SELECT *, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS po,
         CASE WHEN n > 0 THEN ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n) ELSE 0 END AS pe FROM cm)
SELECT CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
            THEN (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0 END AS mcc,
       CASE WHEN pe <> 1 THEN (po - pe) / (1 - pe) ELSE 0 END AS kappa
FROM k
