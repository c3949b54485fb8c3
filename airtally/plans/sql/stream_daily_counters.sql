SELECT entry AS hash_key, field, sum(total) AS value
FROM (
    FROM stored_totals
    UNION ALL BY NAME
    FROM figure_totals WHERE origin = 'topics' AND entry NOT LIKE '%:'
)
WHERE target = 'counters'
GROUP BY entry, field
