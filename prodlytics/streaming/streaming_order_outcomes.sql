-- Distinct shop orders per UTC day and status.
SELECT CAST(DATE '1970-01-01' + CAST(floor(inputtime / 86400) AS INTEGER) AS DATE) AS day, status,
       count(DISTINCT order_no) AS orders
FROM web_orders GROUP BY ALL
