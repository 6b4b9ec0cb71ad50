SELECT grantee_name AS role_name, privilege, granted_on, count(*) AS grant_count
FROM access_grants
WHERE deleted_on IS NULL AND granted_to = 'ROLE'
GROUP BY ALL
