SELECT target, entry, field, total
FROM stored_totals
WHERE target != 'provinces' AND entry[:8] NOT IN (SELECT day FROM log_notifications)
UNION ALL
SELECT target, entry, field, total
FROM figure_totals
WHERE target != 'provinces' AND origin = 'log'
