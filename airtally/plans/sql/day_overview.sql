SELECT hash_key[:8] AS day,
       sum(field_value) FILTER (length(hash_key) = 8 AND field_name = 'count') AS order_count,
       sum(field_value) FILTER (length(hash_key) = 8 AND field_name = 'countMonry') AS money,
       sum(field_value) FILTER (length(hash_key) = 8 AND field_name = 'successCount')
           AS success_count,
       sum(field_value) FILTER (length(hash_key) = 8 AND field_name = 'countTime') AS total_ms,
       success_count / nullif(order_count, 0) AS success_rate,
       total_ms / nullif(order_count, 0) AS mean_ms,
       coalesce(sum(field_value) FILTER (length(hash_key) = 9), 0) AS minute_successes,
       success_count - minute_successes AS success_gap
FROM counter_store
WHERE regexp_full_match(hash_key, '\d{8}:?')
GROUP BY 1
