WITH batches AS (
    SELECT day, floor(record_us / 3000000) AS batch, sum(money) AS exact
    FROM topic_notifications
    GROUP BY 1, 2
)
SELECT day, count(*) AS batch_count, sum(exact)::DOUBLE AS money,
       sum(trunc(exact))::BIGINT AS truncated_money, sum(exact - trunc(exact))::DOUBLE AS lost_money
FROM batches
GROUP BY day
