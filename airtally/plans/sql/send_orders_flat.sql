SELECT line_id, request_id, province_code, start_req_time, end_req_time, result_code,
       ok::INT AS success_count, 1 - ok::INT AS fail_count, should_fee::DOUBLE AS should_fee,
       hour, minute
FROM log_sends
