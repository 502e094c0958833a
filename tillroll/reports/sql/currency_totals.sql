-- Header amounts, once per order with lines, by month, currency and channel.
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month_start_date, order_currency, order_channel,
    count(*) AS order_count, CAST(sum(lines) AS BIGINT) AS line_count,
    CAST(sum(revenue) AS DECIMAL(20, 2)) AS line_revenue, CAST(sum(order_amount) AS DECIMAL(20, 2)) AS order_amount,
    CAST(sum(order_tax_amount) AS DECIMAL(20, 2)) AS tax_amount,
    CAST(sum(order_total) AS DECIMAL(20, 2)) AS order_total,
    CAST(CAST(sum(order_total) * 100 AS HUGEINT) * 1000 // nullif(CAST(count(order_total) * 100 AS HUGEINT), 0)
         * 0.001 AS DECIMAL(20, 2)) AS average_total
FROM usable_headers
JOIN (SELECT order_id, count(*) AS lines, sum(line_price) AS revenue FROM fact_lines GROUP BY ALL) USING (order_id)
GROUP BY 1, 2, 3
