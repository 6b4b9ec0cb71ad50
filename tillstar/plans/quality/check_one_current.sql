SELECT grantee_name, granted_to, privilege, granted_on, name, table_catalog, table_schema, count(*) AS current_row_count
FROM access_grants
WHERE deleted_on IS NULL
GROUP BY ALL
HAVING current_row_count >= 2
