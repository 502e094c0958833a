-- One row for each member whose staged rows agree.
SELECT *
FROM (SELECT DISTINCT * EXCLUDE (_load_ts, _source_table) FROM staged_members WHERE customer_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
