SELECT s.topic_name, s.partition_no, s.record_offset, s.request_id,
       floor(min(n.record_us - s.record_us) / 1000)::BIGINT AS wait_ms,
       count(n.record_us) = 0 AS timed_out
FROM topic_events AS s
LEFT JOIN topic_notifications AS n
       ON n.request_id = s.request_id
      AND n.record_us BETWEEN s.record_us - 60000000 AND s.record_us + 600000000
WHERE s.kind = 'send' AND s.reason IS NULL AND s.ok
GROUP BY 1, 2, 3, 4
