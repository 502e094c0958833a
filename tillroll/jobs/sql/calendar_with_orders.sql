-- The days of 2019 to 2025 and the raw orders on each.
SELECT row_number() OVER (ORDER BY date) AS dim_date_sk, date, year(date)::INTEGER AS year,
    'Q' || quarter(date) AS quarter, monthname(date) AS month_name, date_trunc('month', date)::DATE AS month_start_date,
    month(date)::INTEGER AS month_number, week(date)::INTEGER AS week_of_year, day(date)::INTEGER AS day_of_month,
    (isodow(date) - 1)::INTEGER AS day_of_week, dayname(date) AS day_name, isodow(date) > 5 AS is_weekend,
    TIMESTAMP '2023-02-01' AS _dw_load_ts, TIMESTAMP '2023-02-01' AS _dw_update_ts,
    (SELECT count(*) FROM raw_order_header WHERE order_ts::DATE = date) AS order_rows
FROM (SELECT range::DATE AS date FROM range(DATE '2019-01-01', DATE '2026-01-01', INTERVAL 1 DAY))
