-- Each line with the item version that was current at the first load after its sale.
WITH seen AS (
    SELECT l.*, (SELECT min(load_ts) FROM raw_menu_reloads WHERE load_ts > h.order_ts) AS seen_ts
    FROM usable_lines l JOIN usable_headers h USING (order_id)
)
SELECT order_detail_id, seen.menu_item_id, valid_from AS menu_valid_from, quantity, price AS line_price,
    try_cast(CAST(cost_of_goods_usd AS DECIMAL(19, 2)) * quantity AS DECIMAL(10, 2)) AS cogs_amount,
    coalesce(seen_ts, TIMESTAMP '2023-02-01') AS _dw_load_ts
FROM seen
ASOF LEFT JOIN menu_history m
    ON m.menu_item_id = seen.menu_item_id AND coalesce(seen_ts, TIMESTAMP '9999-12-31') >= valid_from
