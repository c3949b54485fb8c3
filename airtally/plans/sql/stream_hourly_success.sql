SELECT entry AS hour, trunc(sum(total) FILTER (field = 'count'))::BIGINT AS success_count,
       sum(total) FILTER (field = 'money') AS money
FROM (FROM stored_totals UNION ALL BY NAME FROM figure_totals WHERE origin = 'topics')
WHERE target = 'money'
GROUP BY entry
