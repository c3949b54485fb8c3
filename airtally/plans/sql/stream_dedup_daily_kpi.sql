SELECT day, count(*) AS order_count, sum(money)::DOUBLE AS money,
       count(*) FILTER (ok) AS success_count, sum(duration_ms)::BIGINT AS total_ms,
       sum(copies - 1)::BIGINT AS dropped_count
FROM (
    SELECT line_text, day, ok, money, duration_ms, count(*) AS copies
    FROM topic_notifications
    GROUP BY ALL
)
GROUP BY day
