SELECT line_id, service_name, request_id, province_code, result_code,
       charge_fee::DOUBLE AS charge_fee, receive_notify_time, start_req_time, end_req_time,
       should_fee::DOUBLE AS should_fee
FROM log_events
WHERE body IS NOT NULL
