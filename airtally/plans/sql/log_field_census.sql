SELECT kind, field_name,
       CASE WHEN engine_type = 'VARCHAR' THEN 'string'
            WHEN engine_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(engine_type) END AS json_type,
       field_name IN ('serviceName', 'requestId', 'provinceCode', 'bussinessRst', 'chargefee',
                      'receiveNotifyTime', 'startReqTime', 'endReqTime', 'shouldfee') AS known,
       count(*) AS line_count, min(line_id) AS first_line_id
FROM (
    SELECT kind, line_id, unnest(json_keys(body)) AS field_name,
           unnest(json_type(body, '$.*')) AS engine_type
    FROM log_events
)
GROUP BY ALL
