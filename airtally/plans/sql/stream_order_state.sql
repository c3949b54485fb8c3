SELECT request_id, receive_notify_time[:14] AS notify_time, ok, money::DOUBLE AS money,
       count(*) OVER same_order AS notify_count,
       count(DISTINCT ok) OVER same_order = 2 AS conflicting
FROM topic_notifications
WINDOW same_order AS (PARTITION BY request_id)
QUALIFY row_number() OVER (same_order ORDER BY notified_at DESC, ok DESC, money DESC) = 1
