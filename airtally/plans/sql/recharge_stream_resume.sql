SELECT target, entry, field, sum(total) AS total
FROM (FROM stored_totals UNION ALL BY NAME FROM figure_totals WHERE origin = 'unread')
GROUP BY target, entry, field
