-- The twenty pairs of city and category with the most revenue in 2022.
SELECT city, country, item_category, CAST(sum(total_revenue) AS DECIMAL(20, 2)) AS revenue
FROM monthly_menu_sales WHERE year = 2022 GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, city NULLS LAST, country NULLS LAST, item_category NULLS LAST
LIMIT 20
