WITH baselines AS (
    SELECT province, (sum(fail_count) + 1) / (sum(order_count) + 2) AS rate
    FROM province_hours
    WHERE hour < '2024030500'
    GROUP BY province
)
SELECT province, hour, order_count, fail_count, coalesce(rate, 0.5) AS baseline,
       fail_count - order_count * baseline > 4 * sqrt(order_count * baseline * (1 - baseline))
           AS anomalous
FROM province_hours LEFT JOIN baselines USING (province)
WHERE hour >= '2024030500'
