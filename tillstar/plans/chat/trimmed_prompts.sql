SELECT *, regexp_replace(content, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS prompt,
    length(prompt) BETWEEN 1 AND 2000 AS is_usable
FROM chat_messages
WHERE role = 'user'
