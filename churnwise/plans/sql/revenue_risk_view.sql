-- Per logged band: joined prediction rows, summed monthly charge and mean probability.
SELECT p.risk_level, count(*) AS customer_count,
       round(sum(c.monthly_charges), 2)::DECIMAL(18,2) AS monthly_revenue_at_risk,
       round(100 * avg(p.probability), 2)::DOUBLE AS avg_churn_prob_pct
FROM score_log p
JOIN account_db c ON c.customer_id = p.customer_id
GROUP BY p.risk_level
ORDER BY monthly_revenue_at_risk DESC NULLS FIRST, p.risk_level ASC NULLS FIRST
