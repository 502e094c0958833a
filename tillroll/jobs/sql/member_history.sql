-- Versions of each member's residence and favourite brand.
WITH RECURSIVE openings AS (
    SELECT customer_id, min(load_ts) AS load_ts FROM accepted_member_deliveries GROUP BY customer_id
    UNION ALL
    SELECT held.customer_id, min(sent.load_ts)
    FROM openings
    JOIN accepted_member_deliveries held USING (customer_id, load_ts)
    JOIN accepted_member_deliveries sent ON sent.customer_id = held.customer_id AND sent.load_ts > held.load_ts
    WHERE sent.city != held.city OR sent.country != held.country OR
        sent.postal_code != held.postal_code OR sent.favourite_brand != held.favourite_brand
    GROUP BY held.customer_id
)
SELECT customer_id, CAST(row_number() OVER versions AS INTEGER) AS version_number,
    city, country, postal_code, favourite_brand, load_ts AS valid_from,
    lead(load_ts, 1, TIMESTAMP '9999-12-31') OVER versions AS valid_to,
    lead(load_ts) OVER versions IS NULL AS is_current
FROM openings
JOIN accepted_member_deliveries USING (customer_id, load_ts)
WINDOW versions AS (PARTITION BY customer_id ORDER BY load_ts)
