SELECT *, printf('%.1f', (20 * fail_count + order_count) // (2 * order_count) / 10) AS fail_rate
FROM (
    SELECT province, count(*) FILTER (NOT ok) AS fail_count, count(*) AS order_count
    FROM log_sends JOIN lookup USING (province_code)
    GROUP BY province
)
