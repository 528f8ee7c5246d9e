-- Precision and recall at every distinct logged probability, plus the end point.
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
), s AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM pairs GROUP BY score
), cum AS (
  SELECT score, pos, neg, sum(pos) OVER (ORDER BY score DESC) AS cum_pos, sum(neg) OVER (ORDER BY score DESC) AS cum_neg FROM s
), t AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM pairs)
SELECT score AS threshold, cum_pos / (cum_pos + cum_neg) AS precision, CASE WHEN P > 0 THEN cum_pos / P END AS recall
FROM cum, t
UNION ALL SELECT NULL, 1.0, 0.0
