WITH slots AS (
    SELECT day, day || printf('%02d%02d', n // 60, n % 60) AS minute
    FROM (SELECT day, unnest(range(1440)) AS n FROM (SELECT DISTINCT day FROM log_notifications))
),
counted AS (
    SELECT slots.day, minute, count(*) FILTER (ok) AS success_count
    FROM slots LEFT JOIN log_notifications USING (minute)
    GROUP BY ALL
)
SELECT minute, success_count,
       sum(success_count) OVER (PARTITION BY day ORDER BY minute)::BIGINT AS running_count,
       avg(success_count) OVER (PARTITION BY day ORDER BY minute ROWS 14 PRECEDING) AS moving_mean
FROM counted
