SELECT topic_name, partition_no, record_offset, request_id, province_code, province, ok,
       money::DOUBLE AS money, duration_ms, day
FROM topic_notifications LEFT JOIN lookup USING (province_code)
