-- Member ids numbered by their first delivery and then by value.
SELECT customer_id, row_number() OVER (ORDER BY min(load_ts), customer_id) AS surrogate_key,
    min(load_ts) AS first_load_ts
FROM member_deliveries WHERE customer_id IS NOT NULL GROUP BY customer_id
