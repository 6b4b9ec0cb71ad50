-- uses: recent_logins
SELECT login_date, count(*) FILTER (is_success = 'YES') AS success_count,
    count(*) FILTER (is_success = 'NO') AS failed_count
FROM recent_logins
GROUP BY ALL
