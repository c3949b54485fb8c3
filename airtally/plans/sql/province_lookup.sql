SELECT line_no, province_code AS code, province,
       CASE WHEN province_code IS NULL OR province IS NULL THEN 'malformed'
            WHEN line_no IN (SELECT line_no FROM accepted_lines) THEN 'accepted'
            ELSE 'duplicate' END AS status
FROM province_tokens
