-- Kaplan-Meier survival per contract and month of tenure.
WITH counted AS (SELECT contract, tenure, churn FROM account_db WHERE churn IN ('Yes', 'No') AND tenure >= 0),
months AS (
  SELECT m.contract, m.tenure,
         (SELECT count(*) FROM counted c WHERE c.contract IS NOT DISTINCT FROM m.contract AND c.tenure >= m.tenure) AS at_risk,
         (SELECT count(*) FROM counted c WHERE c.contract IS NOT DISTINCT FROM m.contract AND c.tenure = m.tenure
                                           AND c.churn = 'Yes') AS churned
  FROM (SELECT DISTINCT contract, tenure FROM counted) m
)
SELECT contract, tenure, at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS survival
FROM months
