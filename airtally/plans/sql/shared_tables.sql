WITH all_lines AS NOT MATERIALIZED (
    SELECT 'log' AS origin, * FROM recharge_log
    UNION ALL BY NAME
    SELECT 'topics' AS origin, topic_name, partition_no, record_offset,
           topic_name || '-' || partition_no AS topic_partition,
           epoch_us(record_ts) AS record_us, record_value AS line_text
    FROM topic_records
),
objects AS NOT MATERIALIZED (
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
                   THEN line_text END AS body
    FROM all_lines
),
fields AS NOT MATERIALIZED (
    SELECT *,
           body ->> 'serviceName' AS service_name,
           body ->> 'requestId' AS request_id,
           body ->> 'provinceCode' AS province_code,
           body ->> 'bussinessRst' AS result_code,
           body ->> 'chargefee' AS charge_text,
           body ->> 'receiveNotifyTime' AS receive_notify_time,
           body ->> 'startReqTime' AS start_req_time,
           body ->> 'endReqTime' AS end_req_time,
           body ->> 'shouldfee' AS should_text
    FROM objects
),
typed AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN strlen(service_name) != length(service_name) THEN 'other'
                WHEN lower(service_name) = 'rechargenotifyreq' THEN 'notify'
                WHEN lower(service_name) = 'sendrechargereq' THEN 'send'
                ELSE 'other' END AS kind,
           coalesce(result_code = '0000', false) AS ok,
           CASE WHEN regexp_full_match(charge_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(charge_text AS DECIMAL(18, 4)) END AS charge_fee,
           CASE WHEN regexp_full_match(should_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(should_text AS DECIMAL(18, 4)) END AS should_fee,
           CASE WHEN regexp_matches(request_id, '^\d{14}')
                THEN try_strptime(request_id[:14], '%Y%m%d%H%M%S') END AS requested_at,
           CASE WHEN regexp_matches(receive_notify_time, '^\d{14}')
                THEN try_strptime(receive_notify_time[:14], '%Y%m%d%H%M%S') END AS notified_at
    FROM fields
),
all_events AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN body IS NULL THEN 'bad_json'
                WHEN kind != 'other' AND requested_at IS NULL THEN 'request_time'
                WHEN kind = 'notify' AND notified_at IS NULL THEN 'notify_time'
                WHEN kind = 'notify' AND ok AND charge_fee IS NULL THEN 'fee'
                WHEN kind = 'send' AND should_fee IS NULL THEN 'fee' END AS reason,
           CASE WHEN ok THEN charge_fee ELSE 0 END AS money,
           epoch_ms(notified_at) - epoch_ms(requested_at) AS duration_ms,
           request_id[:8] AS day, request_id[:10] AS hour, request_id[:12] AS minute
    FROM typed
),
log_events AS (FROM all_events WHERE origin = 'log'),
log_valid AS (FROM log_events WHERE kind != 'other' AND reason IS NULL),
log_notifications AS (FROM log_valid WHERE kind = 'notify'),
log_sends AS (FROM log_valid WHERE kind = 'send'),
topic_events AS (FROM all_events WHERE origin = 'topics'),
topic_notifications AS (FROM topic_events WHERE kind = 'notify' AND reason IS NULL),
province_tokens AS (
    SELECT line_no, nullif(tokens[1], '') AS province_code, nullif(tokens[2], '') AS province
    FROM (SELECT *, string_split_regex(line_text, '[ \t\n\v\f\r]') AS tokens FROM province_lines)
),
accepted_lines AS (
    FROM province_tokens
    WHERE province_code IS NOT NULL AND province IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY province_code ORDER BY line_no) = 1
),
lookup AS (SELECT province_code, province FROM accepted_lines),
province_hours AS (
    SELECT province, hour, count(*) AS order_count, count(*) FILTER (NOT ok) AS fail_count
    FROM log_notifications JOIN lookup USING (province_code)
    GROUP BY province, hour
),
log_orders AS (
    SELECT request_id, day,
           first(province_code ORDER BY line_id) AS province_code,
           count(*) FILTER (kind = 'send') AS send_count,
           count(*) FILTER (kind = 'notify') AS notify_count,
           bool_or(kind = 'send' AND ok) AS accepted,
           CASE WHEN bool_or(kind = 'notify' AND ok) THEN 'succeeded'
                WHEN notify_count > 0 THEN 'failed'
                WHEN accepted THEN 'pending'
                ELSE 'refused' END AS state,
           first(should_fee ORDER BY line_id) FILTER (kind = 'send') AS should_fee,
           first(money ORDER BY line_id) FILTER (kind = 'notify' AND ok) AS money,
           min(duration_ms) FILTER (kind = 'notify') AS duration_ms
    FROM log_valid
    GROUP BY request_id, day
),
-- Three origins: the log, the topics, and the records that the live job's group has not yet read.
counted_notifications AS (
    FROM log_notifications
    UNION ALL FROM topic_notifications
    UNION ALL
    SELECT * REPLACE ('unread' AS origin)
    FROM topic_notifications AS n
    WHERE NOT EXISTS (
        FROM consumer_offsets AS o
        WHERE group_id = 'kpi_main' AND o.topic_partition = n.topic_partition
          AND record_offset < until_offset
    )
),
figure_terms AS (
    FROM (
        SELECT origin, topic_name, partition_no, record_offset, line_text, unnest([
            {target: 'counters', entry: day, field: 'count', term: 1::DECIMAL(38, 4)},
            {target: 'counters', entry: day, field: 'countMonry', term: money},
            {target: 'counters', entry: day, field: 'successCount', term: ok::INT},
            {target: 'counters', entry: day, field: 'countTime', term: duration_ms},
            {target: 'counters', entry: day || ':', field: minute, term: ok::INT},
            {target: 'failures', entry: hour, field: province, term: 1 - ok::INT},
            {target: 'provinces', entry: province, field: 'successCount', term: ok::INT},
            {target: 'provinces', entry: province, field: 'count', term: 1},
            {target: 'money', entry: hour, field: 'count', term: ok::INT},
            {target: 'money', entry: hour, field: 'money', term: money}
        ], recursive := true)
        FROM counted_notifications LEFT JOIN lookup USING (province_code)
    )
    WHERE entry IS NOT NULL AND field IS NOT NULL
),
figure_totals AS (
    SELECT origin, target, entry, field, sum(term)::DOUBLE AS total
    FROM figure_terms
    GROUP BY origin, target, entry, field
),
stored_totals AS (
    SELECT target, entry, field, fsum(term) AS total, count(*) AS source_rows
    FROM (
        SELECT 'counters', hash_key, field_name, field_value FROM counter_store
        UNION ALL SELECT 'failures', hour_key, province, fail_count FROM failure_inserts
        UNION ALL SELECT 'provinces', province, 'successCount', success_count FROM province_inserts
        UNION ALL SELECT 'provinces', province, 'count', order_count FROM province_inserts
        UNION ALL SELECT 'money', hour_key, 'count', success_count FROM money_inserts
        UNION ALL SELECT 'money', hour_key, 'money', money_sum FROM money_inserts
    ) AS stored (target, entry, field, term)
    GROUP BY target, entry, field
)
