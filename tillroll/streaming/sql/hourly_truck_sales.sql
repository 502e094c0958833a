-- Distinct orders and their takings per truck and hour.
SELECT truck_id, date_trunc('hour', order_ts) AS hour_start, count(*) AS order_count,
    CAST(sum(order_total) AS DECIMAL(20, 2)) AS takings
FROM (SELECT DISTINCT order_id, truck_id, order_ts, order_total FROM staged_headers)
WHERE order_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY ALL
