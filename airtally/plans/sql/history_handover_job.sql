WITH copies AS (
    SELECT target, entry, field, term,
           count(*) FILTER (origin = 'log') AS logged,
           count(*) FILTER (origin = 'topics') AS published
    FROM figure_terms
    GROUP BY target, entry, field, term, line_text
)
SELECT target, entry, field,
       sum(term * logged)::DOUBLE AS history_total,
       sum(term * greatest(published - logged, 0))::DOUBLE AS live_total,
       sum(term * greatest(published, logged))::DOUBLE AS total
FROM copies
GROUP BY target, entry, field
