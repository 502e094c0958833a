-- The true numbers of buying members at the four levels.
SELECT CASE grouping(city, month_start_date)
        WHEN 0 THEN 'city_month' WHEN 1 THEN 'city' WHEN 2 THEN 'month' ELSE 'all' END AS level,
    city, country, month_start_date, count(*) AS line_count, count(DISTINCT customer_id) AS members
FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month_start_date FROM fact_lines)
JOIN usable_places USING (location_id)
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY CUBE ((city, country), month_start_date)
HAVING count(*) > 0
