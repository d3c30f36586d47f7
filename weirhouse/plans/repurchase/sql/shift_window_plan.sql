-- uses: history_items, default_windows
SELECT
    *,
    (SELECT count(DISTINCT user_id) FROM history_items WHERE dw_dt BETWEEN y_start AND y_end)
        AS y_buyers,
    (SELECT count(DISTINCT user_id) FROM history_items WHERE dw_dt BETWEEN x_start AND x_end)
        AS x_buyers
FROM default_windows
