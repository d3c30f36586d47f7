-- uses: ods_order_load, model_product_build, ods_show_merge
SELECT
    line_seq, dw_dt, dw_ts, o.dw_src_id,
    p.dw_id AS product_dw_id, o.barcode AS product_dw_src_id,
    live.dw_id AS show_dw_id, o.show_id AS show_dw_src_id,
    preview.dw_id AS preview_show_dw_id, preview_show_id AS preview_show_dw_src_id,
    replay.dw_id AS replay_show_dw_id, replay_show_id AS replay_show_dw_src_id,
    pay_dt, user_id, order_id, quantity, price, warehouse_id, coupon_id, event_id,
    copon_discount_amount, system_discount_amount, tax_amount, logistics_amount
FROM ods_order_load o
JOIN model_product_build p ON p.barcode = o.barcode
LEFT JOIN ods_show_merge live ON live.show_id = o.show_id
LEFT JOIN ods_show_merge preview ON preview.show_id = preview_show_id
LEFT JOIN ods_show_merge replay ON replay.show_id = replay_show_id
