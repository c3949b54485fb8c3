SELECT level,
       CASE WHEN level NOT IN ('total', 'province') THEN day END AS day,
       CASE WHEN level LIKE 'hour%' THEN hour END AS hour,
       CASE WHEN level LIKE '%province' THEN province END AS province,
       count(*) AS order_count, count(*) FILTER (ok) AS success_count,
       sum(money)::DOUBLE AS money, avg(duration_ms) AS mean_ms
FROM (
    SELECT *, unnest(['total', 'day', 'hour', 'province', 'day_province', 'hour_province']) AS level
    FROM log_notifications LEFT JOIN lookup USING (province_code)
)
GROUP BY 1, 2, 3, 4
