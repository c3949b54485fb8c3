SELECT topic_name, partition_no, sum(records)::BIGINT AS record_count,
       max(records) AS peak_records,
       strftime(first(start ORDER BY records DESC, start), '%Y%m%d%H%M%S') AS peak_time,
       count(*) FILTER (records > 300) AS overfull_batches,
       sum(records) / sum(sum(records)) OVER (PARTITION BY topic_name) AS share
FROM (
    SELECT topic_name, partition_no, count(*) AS records,
           time_bucket(INTERVAL 3 SECOND, make_timestamp(epoch_us(record_ts))) AS start
    FROM topic_records
    GROUP BY ALL
)
GROUP BY topic_name, partition_no
