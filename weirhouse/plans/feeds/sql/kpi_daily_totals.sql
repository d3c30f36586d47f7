-- uses: counted_rows
SELECT
    dt, kind, id,
    sum(count(*)) OVER (PARTITION BY dt, kind)::BIGINT AS all_kind_num,
    400 AS total_ts, count(*) AS total_num, count(*) AS success_num
FROM counted_rows
GROUP BY dt, kind, id
