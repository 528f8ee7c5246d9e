-- Expected remaining months (to month 72) and revenue of each retained account.
WITH counted AS (SELECT contract, tenure, churn FROM account_db WHERE churn IN ('Yes', 'No') AND tenure >= 0),
ended AS (
  SELECT contract, tenure, count(*) AS n, count(*) FILTER (WHERE churn = 'Yes') AS churned FROM counted GROUP BY ALL
), factors AS (
  SELECT contract, tenure,
         1 - churned / sum(n) OVER (PARTITION BY contract ORDER BY tenure DESC) AS factor
  FROM ended
), curve AS (
  SELECT c.contract, t.month,
         coalesce((SELECT product(factor) FROM factors f
                   WHERE f.contract IS NOT DISTINCT FROM c.contract AND f.tenure <= t.month), 1) AS survival
  FROM (SELECT DISTINCT contract FROM counted) c CROSS JOIN (SELECT unnest(range(0, 73)) AS month) t
), ahead AS (
  SELECT s.contract, s.month, coalesce(sum(l.survival) / any_value(s.survival), 0) AS expected_months
  FROM curve s LEFT JOIN curve l ON l.contract IS NOT DISTINCT FROM s.contract AND l.month > s.month
  GROUP BY ALL
)
SELECT a.customer_id, a.contract, a.tenure, coalesce(h.expected_months, 0) AS expected_months,
       a.monthly_charges::DOUBLE * coalesce(h.expected_months, 0) AS remaining_value
FROM account_db a LEFT JOIN ahead h ON h.contract IS NOT DISTINCT FROM a.contract AND h.month = a.tenure
WHERE a.churn = 'No' AND a.tenure >= 0
