-- Mean logged probability and observed churn rate in ten right-closed bins.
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
SELECT bin, avg(score) AS mean_predicted, avg(label::DOUBLE) AS fraction_positive, count(*) AS rows FROM (
  SELECT *, ((score > 0.1)::INTEGER + (score > 0.2)::INTEGER + (score > 0.3)::INTEGER + (score > 0.4)::INTEGER
           + (score > 0.5)::INTEGER + (score > 0.6)::INTEGER + (score > 0.7)::INTEGER + (score > 0.8)::INTEGER
           + (score > 0.9)::INTEGER)::INTEGER AS bin
  FROM pairs) GROUP BY bin ORDER BY bin
