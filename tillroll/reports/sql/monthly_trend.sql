-- Revenue and margin of each month of 2022.
SELECT year, month_name, month_start_date, CAST(sum(total_revenue) AS DECIMAL(20, 2)) AS revenue,
    CAST(sum(total_margin) AS DECIMAL(20, 2)) AS margin
FROM monthly_menu_sales WHERE year = 2022 GROUP BY ALL
