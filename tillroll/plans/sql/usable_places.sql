-- One row for each place whose staged rows agree.
SELECT *
FROM (SELECT DISTINCT * EXCLUDE (_load_ts, _source_table) FROM staged_places WHERE location_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY location_id) = 1
