SELECT file_name, count(*) AS notify_count,
       count(*) FILTER (notified_at < requested_at) AS too_early_count,
       count(*) FILTER (notified_at > requested_at + INTERVAL 30 DAY) AS too_late_count,
       avg(duration_ms) AS mean_ms,
       avg(duration_ms) FILTER (
           notified_at BETWEEN requested_at AND requested_at + INTERVAL 30 DAY
       ) AS plausible_mean_ms
FROM log_notifications
GROUP BY file_name
