-- Predictions with which an account newly enters the top risk band.
WITH known AS (
  SELECT l.*, a.monthly_charges,
         lag(l.probability) OVER (PARTITION BY customer_id ORDER BY l.predicted_at, l.prediction_id) AS previous_probability
  FROM score_log l JOIN account_db a USING (customer_id)
  WHERE l.probability IS NOT NULL
)
SELECT prediction_id, customer_id, predicted_at, previous_probability, probability, monthly_charges
FROM known
WHERE probability >= 0.8 AND (previous_probability IS NULL OR previous_probability < 0.8)
