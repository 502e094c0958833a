-- One row for each member and delivery in which the member's rows agree.
SELECT *
FROM (SELECT DISTINCT * FROM member_deliveries WHERE customer_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY customer_id, load_ts) = 1
