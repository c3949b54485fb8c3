SELECT * REPLACE (should_fee::DOUBLE AS should_fee, money::DOUBLE AS money)
FROM log_orders
