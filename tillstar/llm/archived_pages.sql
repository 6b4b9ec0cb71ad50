SELECT page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_page_id, NULL) AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           min(page_id) OVER (PARTITION BY payload) AS first_page_id,
           payload_bytes >= 100 AND page_id IS DISTINCT FROM first_page_id AS is_revisit
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
