-- Weekly servings per ingredient and city.
WITH entries AS (
    SELECT menu_item_id, unnest(
        try_cast(menu_item_health_metrics_obj AS JSON) ->> '$.menu_item_health_metrics[0].ingredients[*]'
    ) AS entry
    FROM raw_menu
)
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, city, country, ingredient,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS servings, count(DISTINCT menu_item_id) AS item_count
FROM report_lines
JOIN (SELECT DISTINCT menu_item_id, trim(entry, ' ') AS ingredient FROM entries) USING (menu_item_id)
WHERE ingredient != '' GROUP BY ALL
