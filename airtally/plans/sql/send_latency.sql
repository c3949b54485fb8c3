WITH calls AS (
    SELECT hour, province,
           CASE WHEN regexp_full_match(start_req_time, '\d{17}')
                 AND regexp_full_match(end_req_time, '\d{17}')
                THEN epoch_ms(try_strptime(end_req_time, '%Y%m%d%H%M%S%g'))
                   - epoch_ms(try_strptime(start_req_time, '%Y%m%d%H%M%S%g')) END AS latency
    FROM log_sends JOIN lookup USING (province_code)
)
SELECT hour, province, count(*) AS send_count, count(*) FILTER (latency >= 0) AS timed_count,
       avg(latency) FILTER (latency >= 0) AS mean_ms, max(latency) FILTER (latency >= 0) AS max_ms
FROM calls
GROUP BY hour, province
