-- Orders, takings and waits of each truck's shifts.
SELECT truck_id, shift_id, count(*) AS order_count, count(DISTINCT customer_id) AS member_count,
    min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
    CAST(sum(order_total) AS DECIMAL(20, 2)) AS takings, count(wait) AS timed_orders,
    avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds
FROM order_waits WHERE truck_id IS NOT NULL AND shift_id IS NOT NULL GROUP BY ALL
