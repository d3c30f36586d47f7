-- uses: table_row_changes
WITH declared AS (
    SELECT log_pos, op, table_name, CASE table_name
        WHEN 'WxAccountTable' THEN [openid, state, nickname, city, subscribe_time, scan_num, coupon_date, active_bits]
        WHEN 'WxAccountTable_old' THEN [openid, city, coupon_date]
        WHEN 'wxaccounttable' THEN [scan_num, openid, subscribe_time, state, active_bits]
    END AS row_values
    FROM table_row_changes
)
SELECT table_name, row_values, count(*) AS copies
FROM (
    SELECT *, max(log_pos) FILTER (op = 'delete') OVER (PARTITION BY table_name, row_values) AS deleted_at
    FROM declared
)
WHERE row_values IS NOT NULL AND op = 'insert' AND (deleted_at IS NULL OR deleted_at <= log_pos)
GROUP BY ALL
