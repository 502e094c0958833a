-- Revenue, discount and margin per month and line discount code.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start_date, discount_id, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count, CAST(coalesce(sum(line_price), 0) AS DECIMAL(20, 2)) AS revenue,
    CAST(coalesce(sum(discount_amount), 0) AS DECIMAL(20, 2)) AS discount,
    CAST(coalesce(sum(cogs_amount), 0) AS DECIMAL(20, 2)) AS cogs,
    CAST(revenue - discount - cogs AS DECIMAL(20, 2)) AS net_margin,
    count(*) - count(discount_amount) AS unknown_discounts, count(*) - count(cogs_amount) AS unknown_costs
FROM fact_lines WHERE order_date IS NOT NULL GROUP BY 1, 2
