-- uses: purchase_items, current_promotions
SELECT
    event_id, type_name, event_name,
    count(line_seq) AS item_cnt,
    count(DISTINCT user_id) AS buyer_cnt,
    coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(discount_amount), 0) AS discount_amount,
    coalesce(sum(coupon_cnt), 0)::BIGINT AS coupon_cnt
FROM current_promotions
LEFT JOIN purchase_items USING (event_id)
GROUP BY event_id, type_name, event_name
