-- uses: open_findings, admin_role_holders, failed_logins_daily, login_activity_daily
SELECT (SELECT count(*) FROM open_findings) AS open_count,
    (SELECT count(*) FROM open_findings WHERE severity_sort <= 2) AS open_critical,
    (SELECT count(*) FROM admin_role_holders) AS admin_count,
    (SELECT ifnull(sum(failed_attempts), 0)::BIGINT FROM failed_logins_daily) AS failed_logins_30d,
    (SELECT count(DISTINCT user_name) FROM failed_logins_daily) AS failed_login_users,
    min(login_date) AS period_start, max(login_date) AS period_end
FROM login_activity_daily
