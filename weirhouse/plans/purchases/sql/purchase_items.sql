-- uses: ods_order_load, model_product_build, current_promotions
SELECT
    o.*,
    p.dw_id AS product_dw_id, product_name,
    category_1_dw_id, category_1_dw_src_id, category_2_dw_src_id,
    (quantity * price::DECIMAL(28, 4))::DECIMAL(38, 4) AS revenue,
    (revenue + tax_amount + logistics_amount)::DECIMAL(38, 4) AS base_revenue,
    (system_discount_amount + logistics_amount)::DECIMAL(38, 4) AS discount_amount,
    if(coupon_id IS NOT NULL, 1, 0) AS coupon_cnt,
    if(type_name = '专题', 1, 0) AS topic_cnt,
    if(type_name = '活动', 1, 0) AS campaign_cnt
FROM ods_order_load o
JOIN model_product_build p ON p.barcode = o.barcode
LEFT JOIN current_promotions e ON e.event_id = o.event_id
QUALIFY line_seq = max(line_seq) OVER (PARTITION BY user_id, dw_dt, p.dw_id, order_id)
