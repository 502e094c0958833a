-- Monthly margins of the known items, at the cost of the moment of sale and at the current cost.
WITH months AS (
    SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month_start_date, count(*) AS line_count,
        CAST(coalesce(sum(line_price), 0) AS DECIMAL(20, 2)) AS revenue,
        CAST(coalesce(sum(cogs_amount), 0) AS DECIMAL(20, 2)) AS cogs_as_sold,
        CAST(coalesce(sum(try_cast(CAST(cost_of_goods_usd AS DECIMAL(19, 2)) * quantity AS DECIMAL(10, 2))), 0)
             AS DECIMAL(20, 2)) AS cogs_today
    FROM lines_as_of_sale JOIN menu_history USING (menu_item_id)
    WHERE is_current AND order_ts IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    CAST(CAST((revenue - cogs_as_sold) * 100 AS HUGEINT) * 100000 // nullif(CAST(revenue * 100 AS HUGEINT), 0)
         * 0.001 AS DECIMAL(20, 2)) AS margin_pct_as_sold,
    CAST(CAST((revenue - cogs_today) * 100 AS HUGEINT) * 100000 // nullif(CAST(revenue * 100 AS HUGEINT), 0)
         * 0.001 AS DECIMAL(20, 2)) AS margin_pct_today,
    CAST(cogs_as_sold - cogs_today AS DECIMAL(20, 2)) AS restatement
FROM months
