-- uses: history_items, default_windows
SELECT
    user_id, p_ds, y_end, span, category_1_dw_id,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(base_revenue), 0) AS base_revenue,
    coalesce(sum(discount_amount), 0) AS discount_amount
FROM default_windows
JOIN history_items ON dw_dt BETWEEN x_start AND x_end
GROUP BY user_id, p_ds, y_end, span, category_1_dw_id
