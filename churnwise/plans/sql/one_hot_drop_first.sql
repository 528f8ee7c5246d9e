-- Indicators of four account columns without each column's first category.
WITH trimmed AS (
  SELECT customer_id, unnest([1, 2, 3, 4]) AS place,
         unnest([regexp_replace(gender, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
                 coalesce(regexp_replace(internet_service, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), 'No'),
                 regexp_replace(contract, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
                 regexp_replace(payment_method, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')]) AS value
  FROM account_db
), categories AS (
  SELECT place, value, row_number() OVER (PARTITION BY place ORDER BY value NULLS LAST) AS n
  FROM (SELECT DISTINCT place, value FROM trimmed)
)
SELECT t.customer_id, list(CASE WHEN t.value IS NOT DISTINCT FROM c.value THEN 1.0::DOUBLE ELSE 0 END ORDER BY c.place, c.n) AS features
FROM trimmed t JOIN categories c ON c.place = t.place AND c.n > 1
GROUP BY t.customer_id
