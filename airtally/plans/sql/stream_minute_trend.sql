SELECT minute, count(*) FILTER (ok) AS success_count
FROM topic_notifications
GROUP BY minute
