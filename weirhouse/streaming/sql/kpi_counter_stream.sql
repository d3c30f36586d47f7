-- uses: counted_rows
SELECT
    *,
    count(*) OVER (PARTITION BY dt, kind ORDER BY msg_offset) AS all_kind_num,
    400 AS total_ts,
    count(*) OVER (PARTITION BY dt, kind, id ORDER BY msg_offset) AS total_num,
    total_num AS success_num
FROM counted_rows
