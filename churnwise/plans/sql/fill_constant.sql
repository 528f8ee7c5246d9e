-- Service columns with NULL filled by 'No'.
SELECT customer_id, coalesce(phone_service, 'No') AS phone_service, coalesce(multiple_lines, 'No') AS multiple_lines,
       coalesce(online_security, 'No') AS online_security, coalesce(online_backup, 'No') AS online_backup,
       coalesce(device_protection, 'No') AS device_protection, coalesce(tech_support, 'No') AS tech_support,
       coalesce(streaming_tv, 'No') AS streaming_tv, coalesce(streaming_movies, 'No') AS streaming_movies
FROM account_db
