WITH ranked AS (
    SELECT day, province,
           row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, province)::INT AS place,
           count(*) AS order_count, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
    FROM log_notifications JOIN lookup USING (province_code)
    GROUP BY day, province
)
SELECT today.*, earlier.place AS previous_place
FROM ranked AS today
LEFT JOIN ranked AS earlier
       ON earlier.province = today.province
      AND strptime(earlier.day, '%Y%m%d') + INTERVAL 1 DAY = strptime(today.day, '%Y%m%d')
WHERE today.place <= 10
