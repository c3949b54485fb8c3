SELECT entry AS province,
       trunc(sum(total) FILTER (field = 'successCount'))::BIGINT AS success_count,
       trunc(sum(total) FILTER (field = 'count'))::BIGINT AS order_count
FROM (FROM stored_totals UNION ALL BY NAME FROM figure_totals WHERE origin = 'topics')
WHERE target = 'provinces'
GROUP BY entry
