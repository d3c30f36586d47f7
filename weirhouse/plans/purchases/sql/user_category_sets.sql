-- uses: purchase_items
SELECT user_id, list(word ORDER BY word) AS keywords, count(*)::INTEGER AS keyword_count
FROM (
    SELECT user_id, category_1_dw_src_id AS word FROM purchase_items
    UNION SELECT user_id, category_2_dw_src_id FROM purchase_items
)
GROUP BY user_id
