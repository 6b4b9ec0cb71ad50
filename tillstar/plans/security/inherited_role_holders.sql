WITH RECURSIVE memberships AS (
    SELECT DISTINCT granted_to, grantee_name, name
    FROM access_grants
    WHERE deleted_on IS NULL AND privilege = 'USAGE' AND granted_on = 'ROLE'
),
held(user_name, role_name, hops) USING KEY (user_name, role_name) AS (
    SELECT grantee_name, name, 1 FROM memberships WHERE granted_to = 'USER'
    UNION ALL
    SELECT DISTINCT h.user_name, m.name, h.hops + 1
    FROM held h
    JOIN memberships m ON m.granted_to = 'ROLE' AND m.grantee_name = h.role_name
    ANTI JOIN recurring.held known ON known.user_name = h.user_name AND known.role_name = m.name
)
SELECT *, role_name = 'ACCOUNTADMIN' AS is_admin FROM held
