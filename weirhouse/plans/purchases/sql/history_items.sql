-- uses: purchase_items
SELECT
    user_id, dw_dt, product_dw_id, order_id, line_seq, category_1_dw_id, quantity, price,
    revenue, base_revenue, discount_amount, coupon_cnt, topic_cnt, campaign_cnt
FROM purchase_items
