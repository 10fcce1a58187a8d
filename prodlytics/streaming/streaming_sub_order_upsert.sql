-- One current row per order id; rows sharing an id are copies, so the replica is the distinct rows.
SELECT DISTINCT * FROM sub_orders
