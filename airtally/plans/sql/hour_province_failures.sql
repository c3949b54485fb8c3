SELECT hour, province, fail_count
FROM province_hours
