-- The type 1 member dimension after the last delivery.
SELECT * EXCLUDE (load_ts) FROM members_after_each_delivery QUALIFY load_ts = max(load_ts) OVER ()
