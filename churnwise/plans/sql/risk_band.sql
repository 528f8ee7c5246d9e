-- Each logged prediction's band recomputed from its probability, against the stored band.
SELECT prediction_id, probability, CASE WHEN probability >= 0.8 THEN 'Very High' WHEN probability >= 0.6 THEN 'High' WHEN probability >= 0.4 THEN 'Medium' WHEN probability >= 0.2 THEN 'Low' ELSE 'Very Low' END AS risk_level, risk_level AS stored_level,
       coalesce(risk_level = CASE WHEN probability >= 0.8 THEN 'Very High' WHEN probability >= 0.6 THEN 'High' WHEN probability >= 0.4 THEN 'Medium' WHEN probability >= 0.2 THEN 'Low' ELSE 'Very Low' END, false) AS matches
FROM score_log
