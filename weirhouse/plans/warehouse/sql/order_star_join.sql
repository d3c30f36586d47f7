-- uses: model_order_build, model_product_build, ods_show_merge, current_promotions
SELECT
    line_seq, user_id, dw_dt, order_id, product_dw_id, product_dw_src_id, product_name,
    category_1_dw_id, category_1_dw_src_id, category_2_dw_id, category_2_dw_src_id,
    quantity, price, warehouse_id, coupon_id,
    copon_discount_amount, system_discount_amount, tax_amount, logistics_amount,
    o.event_id, type_name AS event_type_name, event_name,
    show_dw_id, show_dw_src_id,
    live.show_name, live.begin_ts AS show_begin_ts, live.end_ts AS show_end_ts,
    preview_show_dw_id, preview_show_dw_src_id, preview.show_name AS preview_show_name,
    preview.begin_ts AS preview_show_begin_ts, preview.end_ts AS preview_show_end_ts,
    replay_show_dw_id, replay_show_dw_src_id, replay.show_name AS replay_show_name,
    replay.begin_ts AS replay_show_begin_ts, replay.end_ts AS replay_show_end_ts
FROM model_order_build o
LEFT JOIN model_product_build p ON p.dw_id = product_dw_id
LEFT JOIN current_promotions e ON e.event_id = o.event_id
LEFT JOIN ods_show_merge live ON live.dw_id = show_dw_id
LEFT JOIN ods_show_merge preview ON preview.dw_id = preview_show_dw_id
LEFT JOIN ods_show_merge replay ON replay.dw_id = replay_show_dw_id
