SELECT word, count(*) AS word_count
FROM (
    SELECT unnest(string_split(text, ' ')) AS word FROM documents
    UNION ALL SELECT unnest(string_split(text, ' ')) FROM conversations
)
WHERE word != ''
GROUP BY word
