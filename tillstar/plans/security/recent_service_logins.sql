-- uses: recent_logins
SELECT row_number() OVER (ORDER BY event_timestamp DESC, user_name, is_success, reported_client_type)::INT AS position,
    event_timestamp, user_name, is_success, reported_client_type
FROM recent_logins
WHERE user_name IN ('RETAIL_ASSISTANT_USER', 'RETAIL_BI_USER') OR user_name ILIKE 'APPSVC%'
QUALIFY position <= 200
