-- One row for each order whose staged rows agree.
SELECT *
FROM (SELECT DISTINCT * EXCLUDE (_load_ts, _source_table) FROM staged_headers WHERE order_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY order_id) = 1
