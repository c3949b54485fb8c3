WITH edits AS (
    SELECT edit_no, epoch_us(edited_at) AS edited_us, tokens[1] AS code, tokens[2] AS new_name
    FROM (SELECT *, string_split_regex(line_text, '[ \t\n\v\f\r]') AS tokens FROM province_edits)
    WHERE tokens[1] != '' AND tokens[2] != ''
),
named AS (
    SELECT ok, coalesce((
        SELECT new_name FROM edits
        WHERE code = n.province_code AND edited_us <= n.record_us
        ORDER BY edited_us DESC, edit_no DESC
        LIMIT 1
    ), lookup.province) AS province
    FROM topic_notifications AS n LEFT JOIN lookup USING (province_code)
)
SELECT province, count(*) FILTER (ok) AS success_count, count(*) AS order_count
FROM named
GROUP BY province
