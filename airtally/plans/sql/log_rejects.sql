SELECT line_id, file_name, reason, line_text
FROM log_events
WHERE reason IS NOT NULL
