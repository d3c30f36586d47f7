-- uses: monitoring_reports
WITH closings AS (
    SELECT dt, (
        SELECT min(msg_offset) FROM monitoring_reports WHERE msg_ts >= days.dt + INTERVAL 26 HOUR
    ) AS closed_at
    FROM (SELECT DISTINCT dt FROM monitoring_reports) days
)
SELECT
    dt, app_id,
    count(*) AS message_count,
    coalesce(sum(json_array_length(report, '$.interfaceInfos')), 0)::BIGINT AS call_count
FROM monitoring_reports
JOIN closings USING (dt)
WHERE msg_offset < closed_at
GROUP BY dt, app_id
