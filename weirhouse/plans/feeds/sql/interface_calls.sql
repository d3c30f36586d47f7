-- uses: monitoring_reports
SELECT
    msg_offset, call_no::INTEGER AS call_no, dt, app_id,
    report ->> '$.basicInfo.appVersion' AS app_version,
    report ->> '$.basicInfo.model' AS device_model,
    report ->> '$.basicInfo.mobileOS' AS mobile_os,
    report ->> '$.basicInfo.mobileOSVersion' AS os_version,
    entry ->> '$.interfaceID' AS interface_id,
    entry ->> '$.state' AS state,
    try_cast(entry ->> '$.timeDuration' AS DOUBLE) AS time_duration
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS call_no
    FROM (SELECT *, json_extract(report, '$.interfaceInfos[*]') AS entries FROM monitoring_reports)
)
