SELECT batch_id, received_at, dataset, count(*) AS line_count,
    strlen(string_agg(line_text || chr(10), '')) AS size_bytes,
    sha256(string_agg(line_text || chr(10), '' ORDER BY line_number)) AS sha256
FROM extract_lines
GROUP BY ALL
