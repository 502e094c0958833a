-- Monthly sales per franchise owner, of the company's trucks and of unknown ones.
WITH trucks AS (
    SELECT *, if(franchise_id IS NULL, 'company', 'franchise') AS kind
    FROM (SELECT DISTINCT truck_id, franchise_id FROM raw_truck)
    QUALIFY count(*) OVER (PARTITION BY truck_id) = 1
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start_date, coalesce(kind, 'unknown') AS ownership,
    franchise_id, (SELECT count(*) FROM raw_franchise o WHERE o.franchise_id = trucks.franchise_id) AS owner_rows,
    count(DISTINCT truck_id) AS truck_count, count(DISTINCT order_id) AS order_count,
    CAST(coalesce(sum(line_price), 0) AS DECIMAL(20, 2)) AS revenue,
    CAST(coalesce(sum(cogs_amount), 0) AS DECIMAL(20, 2)) AS cogs, CAST(revenue - cogs AS DECIMAL(20, 2)) AS margin
FROM fact_lines LEFT JOIN trucks USING (truck_id)
WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
