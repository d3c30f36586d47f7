-- uses: ods_inventory_load
SELECT snapshot_dt, warehouse_id, barcode, stock, line_seq
FROM ods_inventory_load
QUALIFY line_seq = max(line_seq) OVER (PARTITION BY snapshot_dt, warehouse_id, barcode)
