WITH seconds AS (
    SELECT province, requested_at, count(*) AS failures,
           epoch(requested_at - lag(requested_at) OVER (PARTITION BY province ORDER BY requested_at))
               AS quiet
    FROM topic_notifications JOIN lookup USING (province_code)
    WHERE NOT ok
    GROUP BY province, requested_at
)
SELECT province, strftime(min(requested_at), '%Y%m%d%H%M%S') AS first_time,
       strftime(max(requested_at), '%Y%m%d%H%M%S') AS last_time,
       sum(failures)::BIGINT AS fail_count
FROM (
    SELECT *, count(*) FILTER (quiet > 300) OVER (PARTITION BY province ORDER BY requested_at) AS n
    FROM seconds
)
GROUP BY province, n
HAVING fail_count >= 3
