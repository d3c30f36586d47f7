-- uses: purchase_items, ods_show_merge
SELECT
    user_id, dw_dt, product_dw_id, order_id, product_name, quantity, revenue, coupon_id, show_name
FROM purchase_items
LEFT JOIN ods_show_merge USING (show_id)
WHERE dw_dt BETWEEN DATE '2015-07-01' AND DATE '2016-06-30'
