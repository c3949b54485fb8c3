SELECT request_id, province_code, o.should_fee::DOUBLE AS should_fee, o.money::DOUBLE AS money,
       (o.money::DECIMAL(38, 4) - o.should_fee)::DOUBLE AS difference,
       CASE WHEN o.money > o.should_fee THEN 'over' ELSE 'under' END AS direction
FROM log_orders AS o
WHERE o.money != o.should_fee
