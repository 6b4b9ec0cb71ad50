SELECT finding_id, row_number() OVER (ORDER BY severity_sort, created_on DESC, finding_id) AS position,
    scanner_name, severity, severity_sort, state, total_at_risk_count, risk_description, suggested_action,
    created_on, state_last_modified_on
FROM (
    SELECT *, ifnull(list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], severity), 5) AS severity_sort
    FROM security_findings WHERE state = 'Open'
)
