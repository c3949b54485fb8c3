WITH bad AS (
    SELECT *, strptime(hour, '%Y%m%d%H') AS starts
    FROM province_hours
    WHERE order_count >= 5 AND 2 * fail_count >= order_count
),
openings AS (
    FROM bad AS b
    WHERE NOT EXISTS (FROM bad WHERE province = b.province AND starts = b.starts - INTERVAL 1 HOUR)
)
SELECT bad.province, openings.hour AS first_hour, max(bad.hour) AS last_hour,
       count(*)::INT AS hour_count, sum(bad.order_count)::BIGINT AS order_count,
       sum(bad.fail_count)::BIGINT AS fail_count
FROM bad ASOF JOIN openings ON bad.province = openings.province AND bad.starts >= openings.starts
GROUP BY 1, 2
