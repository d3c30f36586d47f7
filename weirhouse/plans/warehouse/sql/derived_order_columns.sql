-- uses: ods_order_load
SELECT
    * EXCLUDE (user_id, dw_dt, dw_ts, dw_src_id),
    copon_discount_amount = 0 AS is_copon_discount,
    system_discount_amount = 0 AS is_system_discount,
    copon_discount_amount = 0 OR system_discount_amount = 0 AS is_discount
FROM ods_order_load
