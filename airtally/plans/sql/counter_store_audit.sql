WITH recount AS (
    SELECT entry AS hash_key, field, total AS log_value
    FROM figure_totals
    WHERE origin = 'log' AND target = 'counters'
),
audited AS (
    SELECT hash_key, field_name AS field, field_value AS stored_value
    FROM counter_store
    WHERE hash_key IN (SELECT hash_key FROM recount)
)
SELECT hash_key, field, stored_value, log_value,
       CASE WHEN log_value IS NULL THEN 'only_stored'
            WHEN stored_value IS NULL THEN 'only_log'
            WHEN abs(stored_value - log_value) < 0.00005 THEN 'equal'
            ELSE 'differs' END AS status
FROM audited FULL JOIN recount USING (hash_key, field)
