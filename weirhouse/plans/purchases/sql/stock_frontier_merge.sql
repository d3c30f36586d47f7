-- uses: final_stock_counts
WITH frontier AS (
    SELECT min(reached) AS dt
    FROM (SELECT max(snapshot_dt) AS reached FROM final_stock_counts GROUP BY warehouse_id)
)
SELECT
    snapshot_dt, barcode,
    list({'warehouse_id': warehouse_id, 'stock': stock} ORDER BY warehouse_id) AS stocks,
    (SELECT dt FROM frontier) AS frontier_dt
FROM final_stock_counts
WHERE snapshot_dt <= (SELECT dt FROM frontier)
GROUP BY snapshot_dt, barcode
