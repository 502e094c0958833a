-- The type 1 member dimension as each delivery, named by load_ts, leaves it.
WITH RECURSIVE deliveries AS (
    SELECT load_ts, row_number() OVER (ORDER BY load_ts) AS step, bool_or(customer_id IS NULL) AS has_null_id
    FROM member_deliveries GROUP BY load_ts
),
states AS (
    SELECT DISTINCT CAST(0 AS BIGINT) AS step, customer_id, NULL::TIMESTAMP AS values_ts, NULL::BOOLEAN AS is_deleted,
        NULL::TIMESTAMP AS inserted, NULL::TIMESTAMP AS updated
    FROM accepted_member_deliveries
    UNION ALL
    SELECT step, customer_id, if(overwrites, load_ts, values_ts), if(overwrites, false, deletes OR is_deleted),
        if(overwrites, coalesce(inserted, load_ts), inserted), if(overwrites OR deletes, load_ts, updated)
    FROM (
        SELECT s.* REPLACE (d.step AS step), d.load_ts,
            sent.customer_id IS NOT NULL AND (
                held.customer_id IS NULL OR
                sent.first_name != held.first_name OR sent.last_name != held.last_name OR
                sent.city != held.city OR sent.country != held.country OR
                sent.postal_code != held.postal_code OR sent.preferred_language != held.preferred_language OR
                sent.gender != held.gender OR sent.favourite_brand != held.favourite_brand OR
                sent.marital_status != held.marital_status OR sent.e_mail != held.e_mail OR
                sent.phone_number != held.phone_number OR
                coalesce(sent.children_count, -1) != coalesce(held.children_count, -1)
            ) AS overwrites,
            coalesce(NOT s.is_deleted AND present.customer_id IS NULL AND NOT d.has_null_id, false) AS deletes
        FROM states s
        JOIN deliveries d ON d.step = s.step + 1
        LEFT JOIN accepted_member_deliveries held ON held.customer_id = s.customer_id AND held.load_ts = s.values_ts
        LEFT JOIN accepted_member_deliveries sent ON sent.customer_id = s.customer_id AND sent.load_ts = d.load_ts
        LEFT JOIN (SELECT DISTINCT customer_id, load_ts FROM member_deliveries) present
            ON present.customer_id = s.customer_id AND present.load_ts = d.load_ts
    )
)
SELECT held.* EXCLUDE (load_ts), is_deleted, inserted AS _dw_load_ts, updated AS _dw_update_ts, d.load_ts
FROM states s
JOIN deliveries d USING (step)
JOIN accepted_member_deliveries held ON held.customer_id = s.customer_id AND held.load_ts = s.values_ts
