-- uses: history_items, user_windows
SELECT
    w.user_id, p_ds, y_end, span,
    (count(line_seq) > 0)::INTEGER AS active,
    count(DISTINCT order_id) AS order_cnt,
    coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(base_revenue), 0) AS base_revenue,
    coalesce(sum(discount_amount), 0) AS discount_amount,
    coalesce(sum(coupon_cnt), 0)::BIGINT AS coupon_cnt,
    coalesce(sum(topic_cnt), 0)::BIGINT AS topic_cnt,
    coalesce(sum(campaign_cnt), 0)::BIGINT AS campaign_cnt
FROM user_windows w
LEFT JOIN history_items i ON i.user_id = w.user_id AND dw_dt BETWEEN x_start AND x_end
GROUP BY w.user_id, p_ds, y_end, span
