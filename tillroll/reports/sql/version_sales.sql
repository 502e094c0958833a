-- Every menu version with its price change and its sales.
SELECT v.*,
    CAST(CAST((v.sale_price_usd - previous_price) * 100 AS HUGEINT) * 100000
         // nullif(CAST(previous_price * 100 AS HUGEINT), 0)
         * 0.001 AS DECIMAL(20, 2)) AS price_change_pct,
    count(order_detail_id) AS line_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
    CAST(coalesce(sum(line_price), 0) AS DECIMAL(20, 2)) AS revenue,
    CAST(coalesce(sum(cogs_amount), 0) AS DECIMAL(20, 2)) AS cogs, CAST(revenue - cogs AS DECIMAL(20, 2)) AS margin
FROM (
    SELECT menu_item_id, valid_from, valid_to, menu_item_name, sale_price_usd, cost_of_goods_usd,
        lag(sale_price_usd) OVER (PARTITION BY menu_item_id ORDER BY valid_from) AS previous_price
    FROM menu_history
) v
LEFT JOIN lines_as_of_sale l ON l.menu_item_id = v.menu_item_id AND l.menu_valid_from = v.valid_from
GROUP BY 1, 2, 3, 4, 5, 6, 7
