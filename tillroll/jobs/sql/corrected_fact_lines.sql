-- The fact after all corrections: each line's latest write, with the order and load time of its first.
SELECT * REPLACE (
    first_value(order_id) OVER writes AS order_id, first_value(_dw_load_ts) OVER writes AS _dw_load_ts
)
FROM (SELECT * FROM fact_lines UNION ALL SELECT * FROM correction_writes)
WINDOW writes AS (PARTITION BY order_detail_id ORDER BY _dw_update_ts)
QUALIFY lead(_dw_update_ts) OVER writes IS NULL
