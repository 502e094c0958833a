-- The first delivery of the menu.
SELECT * EXCLUDE (load_ts), TIMESTAMP '2023-02-01' AS _load_ts, 'MENU' AS _source_table
FROM menu_deliveries WHERE load_ts = TIMESTAMP '2022-01-01'
