-- The staged headers that are not from 2023 or later.
SELECT * FROM staged_headers WHERE order_ts IS NULL OR order_ts < DATE '2023-01-01'
