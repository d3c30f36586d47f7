-- uses: counted_rows
WITH hits AS (
    SELECT c.*, partition_no, msg_ts FROM counted_rows c JOIN apm_topic USING (msg_offset)
    WHERE partition_no BETWEEN 0 AND 3
), passings AS (
    SELECT days.dt, partition_no, min(msg_offset) AS passed_at
    FROM (SELECT DISTINCT dt FROM hits) days
    JOIN hits ON msg_ts >= days.dt + INTERVAL 26 HOUR
    GROUP BY days.dt, partition_no
    QUALIFY count(*) OVER (PARTITION BY days.dt) = 4
), seconds AS (
    SELECT dt, kind, id, strftime(msg_ts, '%H:%M:%S') AS clock, count(*) AS n
    FROM hits JOIN passings USING (dt, partition_no)
    WHERE msg_offset < passed_at
    GROUP BY ALL
)
SELECT
    dt, kind, id,
    max(n) AS max_tps,
    first(clock ORDER BY n DESC, clock) AS peak_time,
    last(n ORDER BY clock) AS cur_tps
FROM seconds
GROUP BY ALL
