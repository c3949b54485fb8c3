WITH totals AS (
    SELECT hour, date_trunc('hour', requested_at) AS starts,
           count(*) FILTER (ok) AS success_count, sum(money)::DOUBLE AS money
    FROM log_notifications
    GROUP BY ALL
)
SELECT h.hour, h.success_count, h.money,
       d.success_count AS success_day_before, w.success_count AS success_week_before,
       h.money / nullif(d.money, 0) AS money_day_ratio,
       h.money / nullif(w.money, 0) AS money_week_ratio
FROM totals AS h
LEFT JOIN totals AS d ON d.starts = h.starts - INTERVAL 24 HOUR
LEFT JOIN totals AS w ON w.starts = h.starts - INTERVAL 168 HOUR
