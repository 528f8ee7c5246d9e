-- Risk and expected monthly loss per month, from each account's latest prediction before the month's end.
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(predicted_at)), date_trunc('month', max(predicted_at)),
                                INTERVAL 1 MONTH)) AS month
  FROM score_log
), latest AS (
  SELECT m.month, l.customer_id, l.probability
  FROM months m JOIN score_log l ON l.predicted_at < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, l.customer_id ORDER BY l.predicted_at DESC, l.prediction_id DESC) = 1
), counted AS (
  SELECT l.month, l.probability, a.monthly_charges
  FROM latest l JOIN account_db a USING (customer_id) WHERE l.probability IS NOT NULL
)
SELECT strftime(m.month, '%Y-%m') AS month, count(c.probability) AS accounts,
       count(*) FILTER (WHERE c.probability >= 0.8) AS very_high, avg(c.probability::DOUBLE) AS avg_probability,
       sum(c.monthly_charges * c.probability)::DOUBLE AS monthly_revenue_loss
FROM months m LEFT JOIN counted c USING (month)
GROUP BY m.month
