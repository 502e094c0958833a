-- Each member's latest accepted row, and the last delivery that showed or hid anything new about them.
WITH sightings AS (
    SELECT customer_id, load_ts, to_json([UNPACK(CAST(COLUMNS(* EXCLUDE (load_ts)) AS TEXT))]) AS look
    FROM accepted_member_deliveries
    UNION ALL BY NAME
    (
        SELECT customer_id, unnest((SELECT list(DISTINCT load_ts) FROM member_deliveries)) AS load_ts
        FROM accepted_member_deliveries
        EXCEPT
        SELECT customer_id, load_ts FROM member_deliveries
    )
),
turns AS (
    SELECT * FROM sightings
    QUALIFY look IS DISTINCT FROM lag(look) OVER (PARTITION BY customer_id ORDER BY load_ts)
)
SELECT * EXCLUDE (load_ts)
FROM accepted_member_deliveries
JOIN (
    SELECT customer_id, arg_max(look IS NULL, load_ts) AS is_deleted,
        min(load_ts) AS _dw_load_ts, max(load_ts) AS _dw_update_ts
    FROM turns GROUP BY customer_id
) USING (customer_id)
QUALIFY load_ts = max(load_ts) OVER (PARTITION BY customer_id)
