WITH hourly AS (
    SELECT province, sum(fail_count)::BIGINT AS hourly_failures
    FROM failure_inserts
    GROUP BY province
),
implied AS (
    SELECT province, fsum(order_count - success_count) AS implied_failures
    FROM province_inserts
    GROUP BY province
)
SELECT province, hourly_failures, implied_failures,
       coalesce(hourly_failures, 0) - coalesce(implied_failures, 0) AS gap,
       hourly_failures IS NOT NULL AND implied_failures IS NOT NULL AND gap = 0 AS agrees
FROM hourly FULL JOIN implied USING (province)
