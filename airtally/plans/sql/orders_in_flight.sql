WITH spans AS (
    SELECT strptime(request_id[:14], '%Y%m%d%H%M%S') AS opens,
           opens + to_milliseconds(duration_ms) AS closes
    FROM log_orders
    WHERE duration_ms > 0
),
levels AS (
    SELECT moment, sum(step) OVER (ORDER BY moment)::BIGINT AS open_count, step
    FROM (
        SELECT opens AS moment, 1 AS step FROM spans
        UNION ALL SELECT closes, -1 FROM spans
        UNION ALL SELECT date_trunc('hour', opens), 0 FROM spans
    )
)
SELECT strftime(moment, '%Y%m%d%H') AS hour, count(*) FILTER (step = 1) AS started_count,
       max(open_count) AS peak_open,
       strftime(first(moment ORDER BY open_count DESC, moment), '%Y%m%d%H%M%S') AS peak_time
FROM levels
GROUP BY 1
HAVING started_count > 0
