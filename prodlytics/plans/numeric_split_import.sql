-- A full copy holds exactly the source rows.
SELECT * FROM sub_orders
