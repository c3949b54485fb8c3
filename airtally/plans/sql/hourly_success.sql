SELECT hour, count(*) FILTER (ok) AS success_count, sum(money)::DOUBLE AS money
FROM log_notifications
GROUP BY hour
