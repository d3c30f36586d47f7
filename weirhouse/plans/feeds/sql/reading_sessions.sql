-- uses: counted_readings
WITH paused AS (
    SELECT *, coalesce(read_at - lag(read_at) OVER (PARTITION BY user_id ORDER BY read_at) >= 1800000, true) AS starts
    FROM counted_readings
)
SELECT
    user_id,
    min(read_at) AS start_ms,
    max(read_at) AS end_ms,
    count(*) AS line_count,
    sum(read_time)::BIGINT AS read_time,
    count(DISTINCT nullif(book_id, '')) AS book_cnt
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY read_at) AS session_no FROM paused)
GROUP BY user_id, session_no
