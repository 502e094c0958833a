-- One row for each item and delivery in which the item's rows agree.
SELECT *
FROM (SELECT DISTINCT * FROM menu_deliveries WHERE menu_item_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY menu_item_id, load_ts) = 1
