SELECT province, strftime(latest_start - to_minutes(back), '%Y%m%d%H%M') AS window_start,
       count(*) AS order_count, count(*) FILTER (NOT ok) AS fail_count
FROM (
    SELECT province, ok, time_bucket(INTERVAL 5 MINUTE, requested_at) AS latest_start,
           unnest([0, 5, 10]) AS back
    FROM topic_notifications JOIN lookup USING (province_code)
)
GROUP BY 1, 2
HAVING order_count >= 5 AND 2 * fail_count >= order_count
