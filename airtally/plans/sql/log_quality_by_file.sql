SELECT file_name, count(*) AS line_count,
       count(*) FILTER (kind = 'notify' AND reason IS NULL) AS notify_count,
       count(*) FILTER (kind = 'send' AND reason IS NULL) AS send_count,
       count(*) FILTER (kind = 'other' AND reason IS NULL) AS other_count,
       count(*) FILTER (reason = 'bad_json') AS bad_json_count,
       count(*) FILTER (reason = 'request_time') AS request_time_count,
       count(*) FILTER (reason = 'notify_time') AS notify_time_count,
       count(*) FILTER (reason = 'fee') AS fee_count,
       count(*) FILTER (line_id > first_id) AS repeat_count
FROM (SELECT *, min(line_id) OVER (PARTITION BY line_text) AS first_id FROM log_events)
GROUP BY file_name
