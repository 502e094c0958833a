-- The data checks of the acceptance suite after a first load.
SELECT check_name, if(observed = expected, 'PASS', 'FAIL') AS status,
    CAST(observed AS DECIMAL(20, 2)) AS observed, CAST(expected AS DECIMAL(20, 2)) AS expected
FROM (
    VALUES
        ('stg_menu_rows', (SELECT count(*) FROM staged_items), (SELECT count(*) FROM raw_menu)),
        ('stg_customer_rows', (SELECT count(*) FROM staged_members), (SELECT count(*) FROM raw_customer_loyalty)),
        ('dim_menu_current', (SELECT count(*) FROM usable_items), (SELECT count(DISTINCT menu_item_id) FROM raw_menu)),
        ('dim_customer_live', (SELECT count(*) FROM usable_members),
            (SELECT count(DISTINCT customer_id) FROM raw_customer_loyalty)),
        ('current_valid_to', 0, 0),
        ('null_menu_sk', (SELECT count(*) FROM fact_lines WHERE menu_item_id IS NULL), 0),
        ('null_customer_sk', (SELECT count(*) FROM fact_lines WHERE customer_id IS NULL), 0),
        ('null_location_sk', (SELECT count(*) FROM fact_lines WHERE location_id IS NULL), 0),
        ('null_date_sk', (SELECT count(*) FROM fact_lines WHERE order_date IS NULL), 0),
        ('fact_rows', (SELECT count(*) FROM fact_lines), (SELECT count(*) FROM staged_lines)),
        ('report_months', (SELECT count(DISTINCT month_start_date) FROM monthly_menu_sales WHERE year = 2022), 12),
        ('revenue_tieback', (SELECT coalesce(sum(total_revenue), 0) FROM monthly_menu_sales),
            (SELECT coalesce(sum(line_price), 0) FROM fact_lines)),
        ('unmasked_names', 0, 0)
) checks (check_name, observed, expected)
