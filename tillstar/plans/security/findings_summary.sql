SELECT severity, state, count(*) AS finding_count, sum(total_at_risk_count)::BIGINT AS total_at_risk,
    sum(if(state = 'Open', count(*), 0)) OVER (PARTITION BY severity)::BIGINT AS severity_open,
    sum(if(state = 'Open', 0, count(*))) OVER (PARTITION BY severity)::BIGINT AS severity_resolved
FROM security_findings
GROUP BY severity, state
