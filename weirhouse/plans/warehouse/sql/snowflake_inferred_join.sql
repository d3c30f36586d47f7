-- uses: ods_inventory_load, model_product_build
SELECT
    line_seq, dw_dt, warehouse_id, barcode AS product_dw_src_id, stock,
    dw_id AS product_dw_id,
    product_name AS product_product_name,
    category_1_dw_id AS product_category_1_dw_id,
    category_1_dw_src_id AS product_category_1_dw_keyword,
    category_2_dw_id AS product_category_2_dw_id,
    category_2_dw_src_id AS product_category_2_dw_keyword
FROM ods_inventory_load
LEFT JOIN model_product_build USING (barcode)
