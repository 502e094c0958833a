-- Null and dangling references per link between the raw tables.
WITH links (link, children, parents) AS (
    VALUES
        ('detail_header', (SELECT list(order_id) FROM raw_order_detail), (SELECT list(order_id) FROM raw_order_header)),
        ('header_detail', (SELECT list(order_id) FROM raw_order_header), (SELECT list(order_id) FROM raw_order_detail)),
        ('detail_menu', (SELECT list(menu_item_id) FROM raw_order_detail), (SELECT list(menu_item_id) FROM raw_menu)),
        ('header_customer', (SELECT list(customer_id) FROM raw_order_header),
            (SELECT list(customer_id) FROM raw_customer_loyalty)),
        ('header_location', (SELECT list(location_id) FROM staged_headers),
            (SELECT list(location_id) FROM raw_location)),
        ('header_truck', (SELECT list(truck_id) FROM raw_order_header), (SELECT list(truck_id) FROM raw_truck)),
        ('truck_franchise', (SELECT list(franchise_id) FROM raw_truck), (SELECT list(franchise_id) FROM raw_franchise)),
        ('review_header', (SELECT list(order_id) FROM raw_truck_reviews), (SELECT list(order_id) FROM raw_order_header))
),
orphans AS (
    SELECT * FROM (SELECT link, unnest(children) AS value FROM links)
    ANTI JOIN (SELECT link, unnest(parents) AS value FROM links) USING (link, value)
)
SELECT link, coalesce(len(children), 0) AS child_rows, coalesce(len(children) - list_count(children), 0) AS null_refs,
    (SELECT count(value) FROM orphans WHERE orphans.link = links.link) AS orphan_rows,
    (SELECT count(DISTINCT value) FROM orphans WHERE orphans.link = links.link) AS orphan_keys
FROM links
