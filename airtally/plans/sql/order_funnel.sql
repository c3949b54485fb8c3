SELECT day, province, count(*) AS order_count,
       count(*) FILTER (send_count > 0) AS sent_count,
       count(*) FILTER (accepted) AS accepted_count,
       count(*) FILTER (accepted AND notify_count > 0) AS notified_count,
       count(*) FILTER (accepted AND state = 'succeeded') AS succeeded_count,
       succeeded_count / nullif(sent_count, 0) AS conversion
FROM log_orders LEFT JOIN lookup USING (province_code)
GROUP BY day, province
