-- Each account's latest logged prediction and its number of log rows.
SELECT customer_id, prediction_id, prediction_label, probability, risk_level, predicted_at, predictions
FROM (
  SELECT *,
         row_number() OVER (PARTITION BY customer_id ORDER BY predicted_at DESC, prediction_id DESC) AS rn,
         count(*) OVER (PARTITION BY customer_id) AS predictions
  FROM score_log
  WHERE customer_id IS NOT NULL)
WHERE rn = 1
