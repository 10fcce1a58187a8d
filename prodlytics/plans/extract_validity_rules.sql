-- Rows in, passing and failing the extract rules of billing, products and order lines.
SELECT 'billing' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE coalesce(length(country) > 0 AND length(order_num) > 0 AND length(license) > 0, false)) AS rows_passed,
       count(*) FILTER (WHERE NOT coalesce(length(country) > 0 AND length(order_num) > 0 AND length(license) > 0, false)) AS rows_failed
FROM billing
UNION ALL
SELECT 'products', count(*), count(*) FILTER (WHERE coalesce(product_id > 700, false)),
       count(*) FILTER (WHERE NOT coalesce(product_id > 700, false)) FROM products
UNION ALL
SELECT 'order_lines', count(*), count(*) FILTER (WHERE coalesce(uid > 0 AND product_id > 0, false)),
       count(*) FILTER (WHERE NOT coalesce(uid > 0 AND product_id > 0, false)) FROM order_lines
