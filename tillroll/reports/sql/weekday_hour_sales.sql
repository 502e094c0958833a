-- Orders, units and revenue per city, day of the week and hour.
SELECT city, country, CAST(isodow(order_ts) - 1 AS INTEGER) AS day_of_week,
    CAST(hour(order_ts) AS INTEGER) AS hour_of_day, isodow(order_ts) > 5 AS is_weekend,
    count(DISTINCT order_id) AS order_count, count(DISTINCT order_date) AS trading_days,
    CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(line_price) AS DECIMAL(20, 2)) AS revenue
FROM fact_lines JOIN usable_places USING (location_id) JOIN usable_headers USING (order_id)
WHERE order_date IS NOT NULL GROUP BY ALL
