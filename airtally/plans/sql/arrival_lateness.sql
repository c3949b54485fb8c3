WITH delays AS (
    SELECT *, (floor(record_us / 1000000) - epoch(requested_at))::BIGINT AS delay
    FROM topic_notifications
)
SELECT topic_name, partition_no,
       CASE WHEN delay < 0 THEN 'negative'
            WHEN delay < 60 THEN 'minute'
            WHEN delay < 3600 THEN 'hour'
            WHEN delay < 86400 THEN 'day'
            ELSE 'later' END AS band,
       count(*) AS order_count, sum(money)::DOUBLE AS money, max(delay) AS max_delay_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY topic_name, partition_no) AS share
FROM delays
GROUP BY 1, 2, 3
