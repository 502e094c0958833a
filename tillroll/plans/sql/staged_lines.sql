-- Order lines with amounts in cents.
SELECT * EXCLUDE (load_ts), TIMESTAMP '2023-02-01' AS _load_ts, 'ORDER_DETAIL' AS _source_table
FROM line_deliveries WHERE load_ts IS NULL
