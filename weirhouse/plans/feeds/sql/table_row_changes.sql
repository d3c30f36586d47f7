WITH logged AS (
    SELECT DISTINCT ON (log_pos) * FROM binlog_events
), pairs AS (
    SELECT
        e.log_pos, e.event_type, m.db_name, m.table_name,
        unnest(e.images) AS pair, generate_subscripts(e.images, 1)::INTEGER AS image_no
    FROM logged e
    ASOF JOIN (SELECT * FROM logged WHERE event_type = 'TABLE_MAP') m
        ON m.table_id = e.table_id AND m.log_pos < e.log_pos
), changes AS (
    SELECT log_pos, image_no, 'delete' AS op, db_name, table_name, pair.old_row AS image
    FROM pairs WHERE event_type IN ('DELETE_ROWS', 'UPDATE_ROWS')
    UNION ALL
    SELECT log_pos, image_no, 'insert', db_name, table_name, pair.new_row
    FROM pairs WHERE event_type IN ('WRITE_ROWS', 'UPDATE_ROWS')
)
SELECT
    log_pos, image_no, op, db_name, table_name,
    coalesce(nullif(image.openid, ''), 'nil') AS openid,
    coalesce(image.state::VARCHAR, 'nil') AS state,
    coalesce(nullif(image.nickname, ''), 'nil') AS nickname,
    coalesce(nullif(image.city, ''), 'nil') AS city,
    coalesce(strftime(image.subscribe_time, '%Y-%m-%dT%H:%M:%S'), 'nil') AS subscribe_time,
    coalesce(image.scan_num::VARCHAR, 'nil') AS scan_num,
    coalesce(image.coupon_date::VARCHAR, 'nil') AS coupon_date,
    CASE WHEN image.active_bits IS NULL THEN 'nil' ELSE translate(
        [n FOR n IN range(64) IF (image.active_bits >> n) & 1 = 1]::VARCHAR, '[]', '{}'
    ) END AS active_bits
FROM changes
WHERE image IS NOT NULL
