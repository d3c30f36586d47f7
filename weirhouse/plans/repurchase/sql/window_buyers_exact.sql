-- uses: history_items, default_windows
SELECT
    p_ds, y_end, span, category_1_dw_id,
    count(*) AS item_cnt, count(DISTINCT user_id) AS buyers, count(DISTINCT order_id) AS orders
FROM default_windows
JOIN history_items ON dw_dt BETWEEN x_start AND x_end
GROUP BY p_ds, y_end, span, category_1_dw_id
