SELECT province, count(*) FILTER (ok) AS success_count, count(*) AS order_count
FROM log_notifications JOIN lookup USING (province_code)
GROUP BY province
