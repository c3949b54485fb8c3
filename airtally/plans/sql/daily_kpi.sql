SELECT day, count(*) AS order_count, sum(money)::DOUBLE AS money,
       count(*) FILTER (ok) AS success_count, sum(duration_ms)::BIGINT AS total_ms
FROM log_notifications
GROUP BY day
