WITH texts AS (
    SELECT CASE WHEN requested_at IS NULL THEN 'none' ELSE day END AS day, line_text,
           count(*) FILTER (origin = 'log') AS a, count(*) FILTER (origin = 'topics') AS b
    FROM all_events
    WHERE line_text IS NOT NULL
    GROUP BY 1, 2
)
SELECT day, sum(a)::BIGINT AS log_count, sum(b)::BIGINT AS topic_count,
       sum(greatest(a - b, 0))::BIGINT AS missing_count,
       sum(greatest(b - a, 0))::BIGINT AS surplus_count
FROM texts
GROUP BY day
