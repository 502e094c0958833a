-- What each delivery did to the menu and the members.
WITH events (dimension, load_ts, event) AS (
    VALUES ('dim_menu', TIMESTAMP '2022-01-01', ''), ('dim_customer', TIMESTAMP '2022-01-01', '')
    UNION ALL SELECT 'dim_menu', load_ts, 'delivered' FROM menu_deliveries
    UNION ALL SELECT 'dim_menu', load_ts, 'accepted' FROM accepted_menu_deliveries
    UNION ALL SELECT 'dim_customer', load_ts, 'delivered' FROM member_deliveries
    UNION ALL SELECT 'dim_customer', load_ts, 'accepted' FROM accepted_member_deliveries
    UNION ALL
    SELECT 'dim_menu', valid_from,
        if(valid_from = min(valid_from) OVER (PARTITION BY menu_item_id), 'inserted', 'changed')
    FROM menu_history
    UNION ALL
    SELECT 'dim_customer', load_ts, if(is_deleted, 'deleted', if(_dw_load_ts = load_ts, 'inserted', 'changed'))
    FROM members_after_each_delivery WHERE _dw_update_ts = load_ts
)
SELECT dimension, load_ts, count(*) FILTER (event = 'delivered') AS delivered,
    count(*) FILTER (event = 'inserted') AS inserted, count(*) FILTER (event = 'changed') AS changed,
    count(*) FILTER (event = 'accepted') - inserted - changed AS unchanged,
    delivered - inserted - changed - unchanged AS dropped, count(*) FILTER (event = 'deleted') AS deleted
FROM events GROUP BY dimension, load_ts
