-- uses: history_items
SELECT
    user_id,
    min(dw_dt) AS first_dt,
    max(dw_dt) AS last_dt,
    count(DISTINCT dw_dt) AS active_days,
    count(DISTINCT order_id) AS order_cnt,
    count(DISTINCT product_dw_id) AS product_cnt,
    count(*) AS item_cnt,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(base_revenue), 0) AS base_revenue,
    coalesce(sum(discount_amount), 0) AS discount_amount,
    sum(coupon_cnt)::BIGINT AS coupon_cnt,
    sum(topic_cnt)::BIGINT AS topic_cnt,
    sum(campaign_cnt)::BIGINT AS campaign_cnt
FROM history_items
GROUP BY user_id
