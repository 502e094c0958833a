-- The sales of each month and country that meet each diet.
SELECT month_start_date, country, diet, CAST(coalesce(sum(quantity) FILTER (meets), 0) AS BIGINT) AS quantity,
    CAST(coalesce(sum(line_price) FILTER (meets), 0) AS DECIMAL(20, 2)) AS revenue,
    CAST(CAST(revenue * 100 AS HUGEINT) * 100000 // nullif(CAST(sum(line_price) * 100 AS HUGEINT), 0)
         * 0.001 AS DECIMAL(20, 2)) AS share_pct
FROM (
    SELECT *, unnest(['dairy_free', 'gluten_free', 'healthy', 'nut_free']) AS diet,
        unnest([is_dairy_free_flag, is_gluten_free_flag, is_healthy_flag, is_nut_free_flag]) AS meets
    FROM report_lines
)
GROUP BY month_start_date, country, diet
