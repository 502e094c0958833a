-- Buying members and revenue per month of sign-up and months since.
WITH cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', sign_up_date) AS DATE) AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM latest_members
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_ts) AS INTEGER) AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_members,
    CAST(CAST(active_members * 100 AS HUGEINT) * 100000 // nullif(CAST(cohort_size * 100 AS HUGEINT), 0)
         * 0.001 AS DECIMAL(20, 2)) AS active_pct,
    CAST(coalesce(sum(price), 0) AS DECIMAL(20, 2)) AS revenue
FROM usable_headers JOIN usable_lines USING (order_id) JOIN cohorts USING (customer_id)
WHERE year(order_ts) BETWEEN 2019 AND 2025 AND order_ts >= cohort_month
GROUP BY 1, 2, 3
