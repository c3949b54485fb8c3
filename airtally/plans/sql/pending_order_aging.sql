SELECT province, (DATE '2024-03-12' - strptime(day, '%Y%m%d')::DATE)::INT AS age_days,
       count(*) AS order_count, sum(should_fee)::DOUBLE AS open_money,
       min(request_id) AS oldest_request_id
FROM log_orders LEFT JOIN lookup USING (province_code)
WHERE state = 'pending'
GROUP BY 1, 2
