SELECT finding_id, term, count(*) AS term_count, sum(count(*)) OVER (PARTITION BY finding_id)::BIGINT AS doc_length,
    count(*) OVER (PARTITION BY term) AS doc_freq
FROM (
    SELECT finding_id, lower(unnest(regexp_extract_all(risk_description, '[\pL\pN]+'))) AS term
    FROM security_findings
)
GROUP BY finding_id, term
