-- The first load's fact without the times of loading.
SELECT * EXCLUDE (_dw_load_ts, _dw_update_ts) FROM fact_lines
