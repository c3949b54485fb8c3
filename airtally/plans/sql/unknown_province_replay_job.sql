WITH edits AS (
    SELECT tokens[1] AS province_code, tokens[2] AS new_name
    FROM (SELECT *, string_split_regex(line_text, '[ \t\n\v\f\r]') AS tokens FROM province_edits)
    WHERE tokens[1] != '' AND tokens[2] != ''
    QUALIFY row_number() OVER (PARTITION BY tokens[1] ORDER BY edited_at DESC, edit_no DESC) = 1
),
named AS (
    SELECT day, hour, ok, coalesce(province, new_name) AS name,
           province IS NULL AND new_name IS NOT NULL AS replayed
    FROM topic_notifications
    LEFT JOIN lookup USING (province_code)
    LEFT JOIN edits USING (province_code)
)
SELECT target, entry, field, sum(term)::BIGINT AS total,
       sum(term * replayed::INT)::BIGINT AS recovered
FROM (
    SELECT name, replayed, unnest([
        {target: 'failures', entry: hour, field: name, term: 1 - ok::INT},
        {target: 'provinces', entry: name, field: 'successCount', term: ok::INT},
        {target: 'provinces', entry: name, field: 'count', term: 1},
        {target: 'parked', entry: day, field: 'count', term: 1}
    ], recursive := true)
    FROM named
)
WHERE (target = 'parked') = (name IS NULL)
GROUP BY target, entry, field
