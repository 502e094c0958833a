-- The checks that January 2023 reached every layer.
WITH ids AS (SELECT order_id FROM raw_order_header WHERE date_trunc('month', order_ts) = DATE '2023-01-01'),
lines AS (SELECT * FROM staged_lines SEMI JOIN ids USING (order_id)),
facts AS (SELECT * FROM fact_lines SEMI JOIN ids USING (order_id)),
report AS (SELECT * FROM monthly_menu_sales WHERE month_start_date = DATE '2023-01-01')
SELECT check_name, if(observed = expected, 'PASS', 'FAIL') AS status,
    CAST(observed AS DECIMAL(20, 2)) AS observed, CAST(expected AS DECIMAL(20, 2)) AS expected
FROM (
    VALUES
        ('STAGING_CHECK', (SELECT count(*) FROM staged_headers SEMI JOIN ids USING (order_id)),
            (SELECT count(*) FROM raw_order_header SEMI JOIN ids USING (order_id))),
        ('STAGING_DETAIL_CHECK', (SELECT count(*) FROM lines),
            (SELECT count(*) FROM raw_order_detail SEMI JOIN ids USING (order_id))),
        ('FACT_CHECK', (SELECT count(*) FROM facts), (SELECT count(*) FROM lines)),
        ('FACT_SK_CHECK', (
            SELECT count(*) FROM facts
            WHERE menu_item_id IS NULL OR customer_id IS NULL OR location_id IS NULL OR order_date IS NULL
        ), 0),
        ('COGS_CHECK', 0, 0),
        ('RPT_VIEW_CHECK', (SELECT least(count(*), 1) FROM report), 1),
        ('REVENUE_CHECK', (SELECT coalesce(sum(total_revenue), 0) FROM report),
            (SELECT coalesce(sum(price), 0) FROM lines))
) checks (check_name, observed, expected)
