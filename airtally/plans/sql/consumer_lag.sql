WITH records AS (
    SELECT topic_name || '-' || partition_no AS topic_partition, record_offset FROM topic_records
),
readers AS (
    SELECT group_id, topic_partition FROM consumer_offsets
    UNION
    SELECT unnest((SELECT list(DISTINCT group_id) FROM consumer_offsets)), topic_partition
    FROM (SELECT DISTINCT topic_partition FROM records)
)
SELECT group_id, topic_partition, until_offset AS saved_offset,
       min(record_offset) AS first_offset, max(record_offset) + 1 AS end_offset,
       count(record_offset) FILTER (coalesce(record_offset >= until_offset, true)) AS backlog,
       (backlog + 99) // 100 AS catch_up_seconds,
       CASE WHEN first_offset IS NULL THEN 'no_records'
            WHEN until_offset IS NULL THEN 'not_started'
            WHEN until_offset < first_offset THEN 'before_start'
            WHEN until_offset > end_offset THEN 'past_end'
            WHEN backlog = 0 THEN 'caught_up'
            ELSE 'behind' END AS status
FROM readers
LEFT JOIN consumer_offsets USING (group_id, topic_partition)
LEFT JOIN records USING (topic_partition)
GROUP BY group_id, topic_partition, until_offset
