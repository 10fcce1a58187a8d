-- Pairs of products in one order, how often they occur, and how that compares with chance.
WITH b AS (SELECT DISTINCT trade_no, product_id FROM order_lines),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY ALL),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_both
      FROM b x JOIN b y ON x.trade_no = y.trade_no AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_both, a.orders AS orders_a, c.orders AS orders_b,
       orders_both / a.orders AS confidence_ab, orders_both / c.orders AS confidence_ba,
       orders_both * (SELECT count(DISTINCT trade_no) FROM b) / (a.orders * c.orders) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n c ON c.product_id = product_b
