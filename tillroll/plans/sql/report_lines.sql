-- The fact rows that have an item, a place and a day, with their labels.
SELECT f.*, CAST(date_trunc('month', order_date) AS DATE) AS month_start_date, p.city, p.country,
    m.* EXCLUDE (menu_item_id)
FROM fact_lines f
JOIN usable_items m USING (menu_item_id)
JOIN usable_places p USING (location_id)
WHERE order_date IS NOT NULL
