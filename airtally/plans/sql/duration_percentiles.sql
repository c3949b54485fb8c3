SELECT day, province, timed_count, negative_count,
       sorted[(50 * timed_count + 99) // 100] AS p50_ms,
       sorted[(95 * timed_count + 99) // 100] AS p95_ms,
       sorted[(99 * timed_count + 99) // 100] AS p99_ms,
       sorted[timed_count] AS max_ms
FROM (
    SELECT day, province,
           count(*) FILTER (duration_ms >= 0) AS timed_count,
           count(*) FILTER (duration_ms < 0) AS negative_count,
           list(duration_ms ORDER BY duration_ms) FILTER (duration_ms >= 0) AS sorted
    FROM log_notifications JOIN lookup USING (province_code)
    GROUP BY day, province
)
