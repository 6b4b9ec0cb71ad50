SELECT name AS object_name, granted_on AS object_type, privilege, grantee_name AS grantee,
    privilege <> 'OWNERSHIP'
        AND grantee_name NOT IN ('ACCOUNTADMIN', 'RETAIL_BI_ROLE', 'RETAIL_GOVERNANCE_ROLE', 'RETAIL_ASSISTANT_ROLE')
        AS is_unexpected
FROM access_grants
WHERE deleted_on IS NULL AND granted_to = 'ROLE'
    AND name IN ('PLATFORM_AGENT', 'PLATFORM_TOOL_SERVER', 'FINDINGS_SEARCH', 'LOYALTY_METRICS', 'GOVERNANCE_METRICS')
