-- uses: recent_logins
SELECT user_name, login_date, count(*) AS failed_attempts, count(DISTINCT client_ip) AS distinct_source_ips
FROM recent_logins
WHERE is_success = 'NO'
GROUP BY ALL
