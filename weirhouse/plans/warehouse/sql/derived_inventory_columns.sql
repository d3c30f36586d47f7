-- uses: ods_inventory_load
SELECT line_seq, barcode, stock, stock > 0 AS in_stock, dw_dt AS p_dw_dt
FROM ods_inventory_load
