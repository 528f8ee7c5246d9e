-- Percent of all accounts with each service exactly 'Yes'.
SELECT round(100.0 * count(*) FILTER (WHERE phone_service = 'Yes') / nullif(count(*), 0), 1)::DOUBLE AS phone_pct,
       round(100.0 * count(*) FILTER (WHERE online_security = 'Yes') / nullif(count(*), 0), 1)::DOUBLE AS security_pct,
       round(100.0 * count(*) FILTER (WHERE tech_support = 'Yes') / nullif(count(*), 0), 1)::DOUBLE AS tech_support_pct,
       round(100.0 * count(*) FILTER (WHERE streaming_tv = 'Yes') / nullif(count(*), 0), 1)::DOUBLE AS streaming_tv_pct
FROM account_db
