WITH entries AS (
    SELECT *, try_cast(try_cast(payload AS JSON) ->> '$.message' AS JSON) AS entry FROM apm_topic
)
SELECT msg_offset, msg_ts, msg_ts::DATE AS dt, report, report ->> '$.basicInfo.appID' AS app_id
FROM (SELECT *, try_cast(entry ->> '$.message' AS JSON) AS report FROM entries)
WHERE (entry ->> '$.logger_name') = 'APMInfoDev' AND json_type(report) = 'OBJECT'
