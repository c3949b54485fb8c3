SELECT line_id, request_id, province_code, ok, money::DOUBLE AS money, duration_ms,
       day, hour, minute
FROM log_notifications
