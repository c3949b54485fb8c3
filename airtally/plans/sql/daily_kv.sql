SELECT entry AS hash_key, field, total AS value
FROM figure_totals
WHERE origin = 'log' AND target = 'counters' AND entry NOT LIKE '%:'
