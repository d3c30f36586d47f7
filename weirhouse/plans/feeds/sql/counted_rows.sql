-- uses: monitoring_reports, interface_calls
SELECT msg_offset, 0 AS row_no, dt, 'app' AS kind, app_id AS id FROM monitoring_reports
UNION ALL SELECT msg_offset, call_no, dt, 'interface', interface_id FROM interface_calls
