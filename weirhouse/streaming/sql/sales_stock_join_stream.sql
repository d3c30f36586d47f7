-- uses: ods_order_load, final_stock_counts
WITH sales AS (
    SELECT dw_dt, warehouse_id, barcode, count(*) AS order_lines
    FROM ods_order_load
    WHERE warehouse_id IS NOT NULL
    GROUP BY ALL
), counts AS (
    SELECT snapshot_dt AS dw_dt, warehouse_id, barcode, stock, line_seq AS stock_seq
    FROM final_stock_counts
)
SELECT dw_dt, warehouse_id, barcode, order_lines, stock, stock_seq
FROM sales
FULL JOIN counts USING (dw_dt, warehouse_id, barcode)
WHERE dw_dt <= (SELECT max(dw_dt) FROM sales) AND dw_dt <= (SELECT max(dw_dt) FROM counts)
