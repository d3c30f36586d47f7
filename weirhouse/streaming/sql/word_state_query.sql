-- uses: document_words
SELECT item_id, word_no, word, word_count
FROM (
    SELECT item_id, generate_subscripts(words, 1)::INTEGER AS word_no, unnest(words) AS word
    FROM (SELECT item_id, [w FOR w IN string_split(text, ' ') IF w != ''] AS words FROM benchmark)
)
LEFT JOIN (SELECT word, count(*) AS word_count FROM document_words GROUP BY word) USING (word)
