-- Every staged line under the first reason that keeps it out of the report.
WITH fates AS (
    SELECT l.price, CASE
        WHEN l.order_detail_id IS NULL THEN 'null_id'
        WHEN l.order_detail_id NOT IN (SELECT order_detail_id FROM usable_lines) THEN 'conflict'
        WHEN row_number() OVER (PARTITION BY l.order_detail_id) > 1 THEN 'copy'
        WHEN NOT EXISTS (SELECT 1 FROM staged_headers h WHERE h.order_id = l.order_id) THEN 'no_header'
        WHEN f.order_detail_id IS NULL THEN 'rejected_header'
        WHEN f.menu_item_id IS NULL THEN 'no_menu'
        WHEN f.order_date IS NULL THEN 'no_date'
        WHEN f.location_id IS NULL THEN 'no_location'
        ELSE 'reported' END AS reason
    FROM staged_lines l LEFT JOIN fact_lines f ON f.order_detail_id = l.order_detail_id
)
SELECT reason, count(fates.reason) AS line_count, CAST(coalesce(sum(price), 0) AS DECIMAL(20, 2)) AS revenue
FROM unnest(
    ['null_id', 'conflict', 'copy', 'no_header', 'rejected_header', 'no_menu', 'no_date', 'no_location', 'reported']
) reasons (reason)
LEFT JOIN fates USING (reason)
GROUP BY reason
