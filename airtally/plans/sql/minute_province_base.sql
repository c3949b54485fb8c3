SELECT minute, province_code, count(*) AS order_count, count(*) FILTER (ok) AS success_count,
       sum(money)::DOUBLE AS money, sum(duration_ms)::BIGINT AS total_ms
FROM log_notifications
GROUP BY minute, province_code
