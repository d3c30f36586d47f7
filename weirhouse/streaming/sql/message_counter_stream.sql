SELECT 'messages' AS counter_key, count(*) AS message_count FROM apm_topic
