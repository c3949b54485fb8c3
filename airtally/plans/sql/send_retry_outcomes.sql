WITH attempts AS (
    SELECT day, request_id, bool_or(ok) AS succeeded,
           row_number() OVER (PARTITION BY request_id ORDER BY start_req_time NULLS LAST) AS n
    FROM log_sends
    GROUP BY day, request_id, start_req_time
)
SELECT day, least(n, 5)::INT AS attempt_no, count(*) AS attempt_count,
       count(*) FILTER (succeeded) AS success_count,
       count(*) FILTER (n = first_success) AS first_success_count
FROM (
    SELECT *, min(n) FILTER (succeeded) OVER (PARTITION BY request_id) AS first_success
    FROM attempts
)
GROUP BY 1, 2
