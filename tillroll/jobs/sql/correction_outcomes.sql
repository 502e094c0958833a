-- How many fact rows each delivery of corrections inserts and overwrites when they are merged in order.
WITH writes AS (
    SELECT _dw_update_ts AS load_ts,
        row_number() OVER (PARTITION BY order_detail_id ORDER BY _dw_update_ts) = 1 AS is_first
    FROM (SELECT * FROM fact_lines UNION ALL SELECT * FROM correction_writes)
)
SELECT load_ts, count(*) FILTER (is_first) AS inserted, count(*) FILTER (NOT is_first) AS updated,
    CAST(0 AS BIGINT) AS superseded
FROM (SELECT DISTINCT load_ts FROM raw_order_detail_updates)
LEFT JOIN writes USING (load_ts)
GROUP BY load_ts
