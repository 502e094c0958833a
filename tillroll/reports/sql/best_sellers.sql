-- The three items with the most revenue in each city and month.
SELECT month_start_date, city, country,
    CAST(row_number() OVER (
        market ORDER BY revenue DESC, menu_item_name NULLS LAST, truck_brand_name NULLS LAST
    ) AS INTEGER) AS position,
    menu_item_name, truck_brand_name, quantity, revenue,
    CAST(CAST(revenue * 100 AS HUGEINT) * 100000 // nullif(CAST(sum(revenue) OVER market * 100 AS HUGEINT), 0)
         * 0.001 AS DECIMAL(20, 2)) AS share_pct
FROM (
    SELECT month_start_date, city, country, menu_item_name, truck_brand_name,
        CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
        CAST(coalesce(sum(line_price), 0) AS DECIMAL(20, 2)) AS revenue
    FROM report_lines GROUP BY ALL
)
WINDOW market AS (PARTITION BY month_start_date, city, country)
QUALIFY position <= 3
