SELECT province, should_fee, count(*) AS send_count, count(*) FILTER (NOT ok) AS fail_count,
       count(*) / sum(count(*)) OVER (PARTITION BY province) AS share
FROM log_sends JOIN lookup USING (province_code)
GROUP BY province, should_fee
