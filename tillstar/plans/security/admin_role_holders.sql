SELECT grantee_name AS user_name, name AS granted_role, granted_by, created_on,
    timezone('UTC', created_on)::DATE AS granted_date
FROM access_grants
WHERE (granted_to, privilege, granted_on, name) = ('USER', 'USAGE', 'ROLE', 'ACCOUNTADMIN') AND deleted_on IS NULL
