-- Totals over each account's latest logged prediction.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY predicted_at DESC, prediction_id DESC) AS rn
    FROM score_log WHERE customer_id IS NOT NULL) WHERE rn = 1
)
SELECT count(*) AS total, count(*) FILTER (WHERE probability >= 0.5) AS predicted_churn,
       count(*) FILTER (WHERE probability < 0.5) AS predicted_retained,
       count(*) FILTER (WHERE probability >= 0.8) AS very_high,
       round_even(avg(probability::DOUBLE), 4) AS avg_probability
FROM latest
