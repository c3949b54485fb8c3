WITH witnesses AS (
    SELECT request_id, min(province) AS province
    FROM log_valid JOIN lookup USING (province_code)
    GROUP BY request_id
    HAVING count(DISTINCT province) = 1
),
votes AS (
    SELECT province_code, province, count(DISTINCT request_id) AS orders
    FROM log_valid ANTI JOIN lookup USING (province_code) LEFT JOIN witnesses USING (request_id)
    GROUP BY province_code, province
)
SELECT province_code, sum(orders)::BIGINT AS order_count,
       coalesce(sum(orders) FILTER (province IS NOT NULL), 0)::BIGINT AS placed_count,
       first(province ORDER BY orders DESC, province) FILTER (province IS NOT NULL) AS suggestion,
       coalesce(max(orders) FILTER (province IS NOT NULL), 0) AS agreeing_count
FROM votes
GROUP BY province_code
