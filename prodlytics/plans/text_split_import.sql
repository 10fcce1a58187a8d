-- A full copy holds exactly the source rows, null keys included.
SELECT * FROM web_orders
