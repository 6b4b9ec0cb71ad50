-- uses: conversation_index
SELECT * FROM conversation_index
