SELECT line_id, kind, request_id, province_code
FROM log_valid ANTI JOIN lookup USING (province_code)
