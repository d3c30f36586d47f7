-- uses: final_stock_counts
-- The counts of one spell are those that share the next day with stock.
SELECT
    warehouse_id, barcode,
    min(snapshot_dt) AS first_dt, max(snapshot_dt) AS last_dt, count(*) AS snapshot_count,
    restocked_dt
FROM (
    SELECT *, (
        SELECT min(snapshot_dt)
        FROM final_stock_counts later
        WHERE later.warehouse_id = s.warehouse_id AND later.barcode = s.barcode
            AND later.snapshot_dt > s.snapshot_dt AND later.stock > 0
    ) AS restocked_dt
    FROM final_stock_counts s
    WHERE stock <= 0
)
GROUP BY warehouse_id, barcode, restocked_dt
