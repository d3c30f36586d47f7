-- uses: history_items, default_windows
SELECT user_id, unnest((SELECT list(w) FROM default_windows w), recursive := true)
FROM (SELECT DISTINCT user_id FROM history_items)
