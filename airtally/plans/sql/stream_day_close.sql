SELECT day,
       count(*) FILTER (on_time) AS closed_orders,
       coalesce(sum(money) FILTER (on_time), 0)::DOUBLE AS closed_money,
       count(*) FILTER (NOT on_time) AS late_orders,
       coalesce(sum(money) FILTER (NOT on_time), 0)::DOUBLE AS late_money
FROM (
    SELECT *, record_us < epoch_us(requested_at::DATE + INTERVAL '1 day 30 minutes') AS on_time
    FROM topic_notifications
)
GROUP BY day
