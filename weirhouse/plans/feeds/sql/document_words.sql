SELECT doc_id, generate_subscripts(words, 1)::INTEGER AS word_no, unnest(words) AS word
FROM (SELECT doc_id, [w FOR w IN string_split(text, ' ') IF w != ''] AS words FROM documents)
