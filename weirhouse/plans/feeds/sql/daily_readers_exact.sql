-- uses: counted_readings
SELECT
    *,
    (SELECT count(DISTINCT user_id) FROM counted_readings r WHERE r.dt BETWEEN d.dt - 6 AND d.dt)
        AS readers_7d
FROM (
    SELECT dt, count(*) AS line_count, count(DISTINCT user_id) AS readers
    FROM counted_readings
    GROUP BY dt
) d
