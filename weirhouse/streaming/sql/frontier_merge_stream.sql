WITH in_time AS (
    SELECT partition_no, date_trunc('hour', msg_ts) AS moment
    FROM apm_topic
    WHERE partition_no BETWEEN 0 AND 3
    QUALIFY moment = max(moment) OVER (PARTITION BY partition_no ORDER BY msg_offset)
), frontier AS (
    SELECT min(reached) AS moment
    FROM (SELECT max(moment) AS reached FROM in_time GROUP BY partition_no)
    HAVING count(*) = 4
)
SELECT
    strftime(moment, '%Y-%m-%d %H') AS msg_hour,
    list({'partition_no': partition_no, 'message_count': messages} ORDER BY partition_no) AS totals
FROM (SELECT partition_no, moment, count(*) AS messages FROM in_time GROUP BY ALL)
WHERE moment <= (SELECT moment FROM frontier)
GROUP BY moment
