-- Latest predictions at or above probability 0.8, highest first.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY predicted_at DESC, prediction_id DESC) AS rn
    FROM score_log WHERE customer_id IS NOT NULL) WHERE rn = 1
)
SELECT customer_id, probability, risk_level, predicted_at FROM latest
WHERE probability >= 0.8 ORDER BY probability DESC, customer_id
