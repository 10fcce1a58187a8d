-- Order lines against payment records, per trade number and product.
WITH s AS (
  SELECT trade_no, product_id, count(*) AS n, sum(amount) AS a
  FROM (SELECT DISTINCT id, trade_no, product_id, amount FROM order_lines) GROUP BY ALL),
b AS (SELECT order_num, product_id, count(*) AS n, sum(amount) AS a FROM billing GROUP BY ALL)
SELECT coalesce(trade_no, order_num) AS trade_no, coalesce(s.product_id, b.product_id) AS product_id,
       coalesce(s.n, 0) AS lines, coalesce(b.n, 0) AS records,
       CAST(coalesce(s.a, 0) AS DECIMAL(30,2)) AS ordered_amount,
       CAST(coalesce(b.a, 0) AS DECIMAL(30,2)) AS billed_amount,
       CAST(coalesce(b.a, 0) - coalesce(s.a, 0) AS DECIMAL(30,2)) AS difference,
       CASE WHEN b.n IS NULL THEN 'unbilled' WHEN s.n IS NULL THEN 'no_order' WHEN b.n > s.n THEN 'overbilled'
            WHEN b.n < s.n THEN 'partly_billed' ELSE 'matched' END AS outcome
FROM s FULL JOIN b ON s.trade_no = b.order_num AND s.product_id = b.product_id
