SELECT target, entry, field, total
FROM figure_totals
WHERE origin = 'topics'
