-- uses: findings_search_index
SELECT term, doc_freq, sum(term_count)::BIGINT AS total_count, max(created_on) AS last_seen_on
FROM findings_search_index JOIN security_findings USING (finding_id)
GROUP BY ALL
