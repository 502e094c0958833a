-- How each attribute differs between one delivery of the members and the next.
WITH steps AS (
    SELECT load_ts, lag(load_ts, 1, TIMESTAMP '2022-01-01') OVER (ORDER BY load_ts) AS previous_ts,
        (SELECT list(column_name) FROM (DESCRIBE raw_customer_loyalty) WHERE column_name != 'customer_id') AS names
    FROM raw_customer_reloads GROUP BY load_ts
),
cells AS (
    SELECT *
    FROM (
        SELECT customer_id, load_ts, CAST(COLUMNS(* EXCLUDE (customer_id, load_ts)) AS TEXT)
        FROM accepted_member_deliveries
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (customer_id, load_ts))))
),
pairs AS (
    SELECT sent.load_ts, held.load_ts AS previous_ts, column_name, customer_id, held.value AS was, sent.value AS now
    FROM cells held JOIN cells sent USING (customer_id, column_name)
)
SELECT load_ts, column_name, count(customer_id) AS compared, count(*) FILTER (was != now) AS changed,
    count(now) FILTER (was IS NULL) AS filled, count(was) FILTER (now IS NULL) AS cleared
FROM (SELECT load_ts, previous_ts, unnest(names) AS column_name FROM steps)
LEFT JOIN pairs USING (load_ts, previous_ts, column_name)
GROUP BY load_ts, column_name
