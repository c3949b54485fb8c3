SELECT minute, count(*) FILTER (ok) AS success_count
FROM log_notifications
GROUP BY minute
