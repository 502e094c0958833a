-- Monthly revenue per city and category against the month before, and since January.
WITH months AS (
    SELECT month_start_date, city, country, item_category,
        CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(20, 2)) AS revenue
    FROM monthly_menu_sales GROUP BY ALL
)
SELECT m.*, p.revenue AS previous_revenue,
    CAST(CAST((m.revenue - p.revenue) * 100 AS HUGEINT) * 100000 // nullif(CAST(p.revenue * 100 AS HUGEINT), 0)
         * 0.001 AS DECIMAL(20, 2)) AS growth_pct,
    CAST(sum(m.revenue) OVER (
        PARTITION BY m.city, m.country, m.item_category, year(m.month_start_date) ORDER BY m.month_start_date
    ) AS DECIMAL(20, 2)) AS year_to_date
FROM months m
LEFT JOIN months p ON p.month_start_date = m.month_start_date - INTERVAL 1 MONTH AND p.city IS NOT DISTINCT FROM m.city
    AND p.country IS NOT DISTINCT FROM m.country AND p.item_category IS NOT DISTINCT FROM m.item_category
