SELECT entry AS hour, field AS province, sum(total)::BIGINT AS fail_count
FROM (FROM stored_totals UNION ALL BY NAME FROM figure_totals WHERE origin = 'topics')
WHERE target = 'failures'
GROUP BY entry, field
