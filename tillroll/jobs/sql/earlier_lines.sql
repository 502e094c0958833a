-- The staged lines that carry no order id of 2023 or later.
SELECT * FROM staged_lines
ANTI JOIN (SELECT order_id FROM staged_headers WHERE order_ts >= DATE '2023-01-01') USING (order_id)
