-- Tenure bucket, charge per tenure month and subscribed-service count per account.
SELECT customer_id,
       CASE WHEN tenure > 0 AND tenure <= 12 THEN '0-1yr' WHEN tenure > 12 AND tenure <= 24 THEN '1-2yr'
            WHEN tenure > 24 AND tenure <= 48 THEN '2-4yr' WHEN tenure > 48 AND tenure <= 72 THEN '4+yr' END AS tenure_bucket,
       CASE WHEN tenure + 1 <> 0 THEN monthly_charges::DOUBLE / (tenure + 1) END AS charge_per_tenure,
       ((phone_service = 'Yes') IS TRUE)::INTEGER + ((online_security = 'Yes') IS TRUE)::INTEGER
         + ((online_backup = 'Yes') IS TRUE)::INTEGER + ((device_protection = 'Yes') IS TRUE)::INTEGER
         + ((tech_support = 'Yes') IS TRUE)::INTEGER + ((streaming_tv = 'Yes') IS TRUE)::INTEGER
         + ((streaming_movies = 'Yes') IS TRUE)::INTEGER AS service_count
FROM account_db
