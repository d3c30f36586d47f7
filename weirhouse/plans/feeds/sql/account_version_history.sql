-- uses: account_row_changes
SELECT
    openid,
    count(*) FILTER (op = 'insert') OVER in_order AS version_no,
    state, nickname, city, subscribe_time, scan_num, coupon_date, active_bits,
    log_pos AS valid_from_pos,
    lead(log_pos) OVER in_order AS valid_to_pos
FROM account_row_changes
WHERE openid != 'nil'
WINDOW in_order AS (PARTITION BY openid ORDER BY log_pos, op, image_no)
QUALIFY op = 'insert'
