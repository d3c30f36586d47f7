-- uses: final_stock_counts, purchase_items
SELECT
    snapshot_dt, s.warehouse_id, s.barcode, stock,
    coalesce(sum(quantity), 0)::BIGINT AS sold,
    CASE WHEN sold > 0 THEN 7 * stock::BIGINT / sold END AS cover_days
FROM final_stock_counts s
LEFT JOIN purchase_items i
    ON i.warehouse_id = s.warehouse_id AND i.barcode = s.barcode
    AND dw_dt BETWEEN snapshot_dt - 6 AND snapshot_dt
GROUP BY snapshot_dt, s.warehouse_id, s.barcode, stock
