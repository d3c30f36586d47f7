-- uses: ods_dau_load, ods_event_load, ods_inventory_load, ods_show_merge
SELECT table_name, dw_dt, count(*) AS row_count, count(DISTINCT dw_src_id) AS key_count
FROM (
    SELECT 'dau' AS table_name, dw_dt, dw_src_id FROM ods_dau_load
    UNION ALL SELECT 'event', dw_dt, dw_src_id FROM ods_event_load
    UNION ALL SELECT 'inventory', dw_dt, dw_src_id FROM ods_inventory_load
    UNION ALL SELECT 'show', NULL, dw_src_id FROM ods_show_merge
)
GROUP BY table_name, dw_dt
