-- Every distinct value of each code column with its row count.
SELECT 'member_snapshots' AS table_name, 'vip_type' AS column_name, vip_type AS value, count(*) AS rows FROM member_snapshots GROUP BY ALL
UNION ALL
SELECT 'member_snapshots' AS table_name, 'status' AS column_name, status AS value, count(*) AS rows FROM member_snapshots GROUP BY ALL
UNION ALL
SELECT 'member_snapshots' AS table_name, 'pay_mode' AS column_name, pay_mode AS value, count(*) AS rows FROM member_snapshots GROUP BY ALL
UNION ALL
SELECT 'sub_orders', 'type', type, count(*) FROM sub_orders GROUP BY ALL
UNION ALL
SELECT 'sub_orders', 'status', status, count(*) FROM sub_orders GROUP BY ALL
UNION ALL
SELECT 'sub_orders', 'pay_type', pay_type, count(*) FROM sub_orders GROUP BY ALL
UNION ALL
SELECT 'sub_orders', 'open_type', open_type, count(*) FROM sub_orders GROUP BY ALL
UNION ALL
SELECT 'sub_orders', 'pay_method', pay_method, count(*) FROM sub_orders GROUP BY ALL
UNION ALL
SELECT 'sub_orders', 'pay_origin', pay_origin, count(*) FROM sub_orders GROUP BY ALL
