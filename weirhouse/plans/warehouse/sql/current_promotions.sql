-- uses: ods_event_load
SELECT event_id, type_name, event_name
FROM ods_event_load
QUALIFY line_seq = max(line_seq) OVER (PARTITION BY event_id)
