-- uses: transcript_lines
SELECT conversation_id, count(*) AS message_count,
    list({'role': role, 'content': content} ORDER BY position) AS messages
FROM transcript_lines
GROUP BY conversation_id
