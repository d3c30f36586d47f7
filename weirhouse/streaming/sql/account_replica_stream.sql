-- uses: account_row_changes
SELECT
    openid, state, nickname, city, subscribe_time, scan_num, coupon_date, active_bits,
    count(*) AS copies
FROM (
    SELECT *, max(log_pos) FILTER (op = 'delete') OVER (
        PARTITION BY openid, state, nickname, city, subscribe_time, scan_num, coupon_date, active_bits
    ) AS deleted_at
    FROM account_row_changes
)
WHERE op = 'insert' AND (deleted_at IS NULL OR deleted_at <= log_pos)
GROUP BY ALL
