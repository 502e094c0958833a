-- The first delivery of the members.
SELECT * EXCLUDE (load_ts), TIMESTAMP '2023-02-01' AS _load_ts, 'CUSTOMER_LOYALTY' AS _source_table
FROM member_deliveries WHERE load_ts = TIMESTAMP '2022-01-01'
