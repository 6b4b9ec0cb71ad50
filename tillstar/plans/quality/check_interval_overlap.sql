WITH versions AS MATERIALIZED (
    SELECT row_number() OVER () AS version, created_on AS starts, ifnull(deleted_on, 'infinity') AS ends,
        struct_pack(grantee_name, granted_to, privilege, granted_on, name, table_catalog, table_schema) AS grant_key
    FROM access_grants
)
SELECT unnest(grant_key), overlapping_pairs
FROM (
    SELECT a.grant_key, count(*) AS overlapping_pairs
    FROM versions a JOIN versions b ON a.grant_key IS NOT DISTINCT FROM b.grant_key
    WHERE a.version <> b.version AND a.starts < b.ends AND b.starts < a.ends
    GROUP BY ALL
)
