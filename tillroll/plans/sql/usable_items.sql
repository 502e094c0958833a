-- One row for each menu item whose staged rows agree.
SELECT *
FROM (SELECT DISTINCT * EXCLUDE (_load_ts, _source_table) FROM staged_items WHERE menu_item_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY menu_item_id) = 1
