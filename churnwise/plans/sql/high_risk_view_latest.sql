-- Accounts whose latest prediction is in a high band.
WITH latest AS (
  SELECT * FROM score_log WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY predicted_at DESC, prediction_id DESC) = 1)
SELECT p.prediction_id, p.customer_id, c.gender, c.tenure, c.contract, c.monthly_charges,
       p.probability, p.risk_level, p.predicted_at
FROM latest p JOIN account_db c ON c.customer_id = p.customer_id
WHERE p.risk_level IN ('High', 'Very High', 'Critical')
ORDER BY p.probability DESC NULLS FIRST, p.prediction_id
