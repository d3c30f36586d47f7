WITH fields AS (
    SELECT
        line_seq,
        if(pay_dt IN ('', 'NULL', 'null'), NULL, pay_dt) AS pay_dt,
        if(user_id IN ('', 'NULL', 'null'), NULL, user_id) AS user_id,
        if(order_id IN ('', 'NULL', 'null'), NULL, order_id) AS order_id,
        if(barcode IN ('', 'NULL', 'null'), NULL, barcode) AS barcode,
        if(quantity IN ('', 'NULL', 'null'), NULL, quantity) AS quantity,
        if(price IN ('', 'NULL', 'null'), NULL, price) AS price,
        if(warehouse_id IN ('', 'NULL', 'null'), NULL, warehouse_id) AS warehouse_id,
        if(show_id IN ('', 'NULL', 'null'), NULL, show_id) AS show_id,
        if(preview_show_id IN ('', 'NULL', 'null'), NULL, preview_show_id) AS preview_show_id,
        if(replay_show_id IN ('', 'NULL', 'null'), NULL, replay_show_id) AS replay_show_id,
        if(coupon_id IN ('', 'NULL', 'null'), NULL, coupon_id) AS coupon_id,
        if(event_id IN ('', 'NULL', 'null'), NULL, event_id) AS event_id,
        if(copon_discount_amount IN ('', 'NULL', 'null'), NULL, copon_discount_amount) AS coupon,
        if(system_discount_amount IN ('', 'NULL', 'null'), NULL, system_discount_amount) AS discount,
        if(tax_amount IN ('', 'NULL', 'null'), NULL, tax_amount) AS tax,
        if(logistics_amount IN ('', 'NULL', 'null'), NULL, logistics_amount) AS logistics
    FROM stg_order
)
SELECT
    line_seq,
    try_cast(pay_dt AS DATE) AS dw_dt,
    fields.pay_dt || 'T00:00:00+0000' AS dw_ts,
    order_id AS dw_src_id,
    try_cast(pay_dt AS DATE) AS pay_dt,
    user_id, order_id, barcode,
    try_cast(quantity AS INTEGER) AS quantity,
    try_cast(price AS DECIMAL(18, 4)) AS price,
    warehouse_id, show_id, preview_show_id, replay_show_id, coupon_id, event_id,
    try_cast(coupon AS DECIMAL(18, 4)) AS copon_discount_amount,
    try_cast(discount AS DECIMAL(18, 4)) AS system_discount_amount,
    try_cast(tax AS DECIMAL(18, 4)) AS tax_amount,
    try_cast(logistics AS DECIMAL(18, 4)) AS logistics_amount
FROM fields
WHERE regexp_full_match(pay_dt, '(19|20)\d\d-\d\d-\d\d') AND try_cast(pay_dt AS DATE) IS NOT NULL
    AND user_id IS NOT NULL AND order_id IS NOT NULL AND barcode IS NOT NULL
    AND regexp_full_match(quantity, '-?\d{1,9}') IS NOT FALSE
    AND regexp_full_match(price, '-?\d{1,9}(\.\d{1,4})?') IS NOT FALSE
    AND regexp_full_match(coupon, '-?\d{1,9}(\.\d{1,4})?') IS NOT FALSE
    AND regexp_full_match(discount, '-?\d{1,9}(\.\d{1,4})?') IS NOT FALSE
    AND regexp_full_match(tax, '-?\d{1,9}(\.\d{1,4})?') IS NOT FALSE
    AND regexp_full_match(logistics, '-?\d{1,9}(\.\d{1,4})?') IS NOT FALSE
