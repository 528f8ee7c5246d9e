-- Segments of up to three conditions that churn more than every segment with fewer of them.
WITH labelled AS (
  SELECT customer_id, churn = 'Yes' AS churned,
         unnest(['gender', 'senior_citizen', 'partner', 'dependents', 'phone_service', 'multiple_lines',
                 'internet_service', 'online_security', 'online_backup', 'device_protection', 'tech_support',
                 'streaming_tv', 'streaming_movies', 'contract', 'paperless_billing', 'payment_method',
                 'tenure_group']) AS name,
         unnest([gender, senior_citizen::VARCHAR, partner, dependents, phone_service, multiple_lines,
                 internet_service, online_security, online_backup, device_protection, tech_support,
                 streaming_tv, streaming_movies, contract, paperless_billing, payment_method,
                 CASE WHEN tenure BETWEEN 0 AND 12 THEN '0-1 Year' WHEN tenure BETWEEN 13 AND 24 THEN '1-2 Years'
                      WHEN tenure BETWEEN 25 AND 48 THEN '2-4 Years' ELSE '4+ Years' END]) AS value
  FROM account_db WHERE churn IN ('Yes', 'No')
), trimmed AS (
  SELECT * REPLACE (regexp_replace(value, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS value) FROM labelled WHERE value IS NOT NULL
), conditions AS (
  SELECT customer_id, churned, name,
         name || '=' || CASE WHEN value IN ('No internet service', 'No phone service') THEN 'No' ELSE value END AS c
  FROM trimmed
), members AS (
  SELECT [c] AS s, churned FROM conditions
  UNION ALL
  SELECT [a.c, b.c], a.churned FROM conditions a JOIN conditions b ON a.customer_id = b.customer_id AND a.name < b.name
  UNION ALL
  SELECT [a.c, b.c, d.c], a.churned FROM conditions a JOIN conditions b ON a.customer_id = b.customer_id AND a.name < b.name
  JOIN conditions d ON b.customer_id = d.customer_id AND b.name < d.name
), everyone AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE churn = 'Yes') AS y FROM account_db WHERE churn IN ('Yes', 'No')
), counted AS (
  SELECT s, count(*) AS n, count(*) FILTER (WHERE churned) AS y FROM members GROUP BY s
  UNION ALL SELECT [], n, y FROM everyone
), large AS (
  SELECT * FROM counted WHERE 100 * n >= (SELECT n FROM everyone) AND len(s) > 0
), smaller AS (
  SELECT s, n, y, unnest(CASE len(s) WHEN 1 THEN [[]] WHEN 2 THEN [[], [s[1]], [s[2]]]
                         ELSE [[], [s[1]], [s[2]], [s[3]], [s[1], s[2]], [s[1], s[3]], [s[2], s[3]]] END) AS part
  FROM large
)
SELECT array_to_string(m.s, '; ') AS conditions, m.n AS accounts, m.y AS churned, m.y / m.n AS churn_rate,
       m.y / m.n / (SELECT y / n FROM everyone) AS lift
FROM smaller m JOIN counted p ON p.s = m.part
GROUP BY m.s, m.n, m.y HAVING bool_and(m.y * p.n > p.y * m.n)
