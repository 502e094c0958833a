-- Every report line counted once at each combination of levels.
SELECT time_level, place_level, product_level, CAST(date_trunc(time_level, order_date) AS DATE) AS period_start,
    if(place_level = 'all', NULL, country) AS country, if(place_level = 'city', city, NULL) AS city,
    if(product_level = 'all', NULL, item_category) AS item_category,
    if(product_level = 'item', menu_item_name, NULL) AS menu_item_name,
    CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(line_price) AS DECIMAL(20, 2)) AS revenue,
    CAST(sum(cogs_amount) AS DECIMAL(20, 2)) AS cogs, CAST(revenue - cogs AS DECIMAL(20, 2)) AS margin,
    CAST(CAST(margin * 100 AS HUGEINT) * 100000 // nullif(CAST(revenue * 100 AS HUGEINT), 0)
         * 0.001 AS DECIMAL(20, 2)) AS margin_pct
FROM (
    SELECT *, unnest(['year', 'quarter', 'month']) AS time_level
    FROM (
        SELECT *, unnest(['all', 'country', 'city']) AS place_level
        FROM (SELECT *, unnest(['all', 'category', 'item']) AS product_level FROM report_lines)
    )
)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
