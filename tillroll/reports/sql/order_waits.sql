-- The usable headers with the seconds until serving, where those make sense.
SELECT *, if(served_ts >= order_ts, (epoch_us(served_ts) - epoch_us(order_ts)) / 1e6, NULL) AS wait
FROM usable_headers
