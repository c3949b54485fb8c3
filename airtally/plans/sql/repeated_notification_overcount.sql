WITH marked AS (
    SELECT *, count(*) OVER same_order AS copies,
           count(DISTINCT ok) OVER same_order AS outcomes,
           min(line_id) FILTER (ok) OVER same_order AS true_line
    FROM log_notifications
    WINDOW same_order AS (PARTITION BY request_id)
)
SELECT day, count(*) AS notify_count, count(DISTINCT request_id) AS order_count,
       count(DISTINCT request_id) FILTER (copies > 1) AS repeated_orders,
       count(DISTINCT request_id) FILTER (outcomes > 1) AS conflicting_orders,
       count(*) FILTER (ok AND line_id != true_line) AS surplus_successes,
       coalesce(sum(money) FILTER (line_id != true_line), 0)::DOUBLE AS surplus_money,
       coalesce(sum(money) FILTER (line_id = true_line), 0)::DOUBLE AS net_money
FROM marked
GROUP BY day
