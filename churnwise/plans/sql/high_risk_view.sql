-- High, Very High and Critical predictions joined to their accounts.
SELECT p.prediction_id, p.customer_id, c.gender, c.tenure, c.contract, c.monthly_charges,
       p.probability, p.risk_level, p.predicted_at
FROM score_log p
JOIN account_db c ON c.customer_id = p.customer_id
WHERE p.risk_level IN ('High', 'Very High', 'Critical')
ORDER BY p.probability DESC NULLS FIRST, p.prediction_id
