SELECT row_number() OVER (ORDER BY order_count DESC, province)::INT AS place, *,
       printf('%.1f', (20 * success_count + order_count) // (2 * order_count) / 10) AS success_rate
FROM (
    SELECT province, count(*) FILTER (ok) AS success_count, count(*) AS order_count
    FROM log_notifications JOIN lookup USING (province_code)
    GROUP BY province
)
QUALIFY place <= 10
