-- uses: history_items, user_windows
SELECT w.user_id, p_ds, y_start, y_end, (count(line_seq) > 0)::INTEGER AS label
FROM (SELECT DISTINCT user_id, p_ds, y_start, y_end FROM user_windows) w
LEFT JOIN history_items i ON i.user_id = w.user_id AND dw_dt BETWEEN y_start AND y_end
GROUP BY w.user_id, p_ds, y_start, y_end
