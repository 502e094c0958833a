-- One row for each order line whose staged rows agree.
SELECT *
FROM (SELECT DISTINCT * EXCLUDE (_load_ts, _source_table) FROM staged_lines WHERE order_detail_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY order_detail_id) = 1
