SELECT target, entry, field, total, source_rows
FROM stored_totals
WHERE target != 'counters'
