-- Prediction rows and mean probability per logged band.
SELECT risk_level, count(*) AS customer_count,
       round(100 * avg(probability), 2)::DOUBLE AS avg_churn_probability_pct
FROM score_log
GROUP BY risk_level
ORDER BY avg_churn_probability_pct DESC NULLS LAST, risk_level ASC NULLS FIRST
