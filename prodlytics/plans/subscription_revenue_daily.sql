-- Paid normal subscription orders and revenue per UTC+8 day, product line and term.
WITH o AS (SELECT DISTINCT * FROM sub_orders WHERE status = '20' AND pay_type = '1')
SELECT CAST(DATE '1970-01-01' + CAST(floor((inputtime + 28800) / 86400) AS INTEGER) AS DATE) AS day, CASE pay_origin WHEN '1' THEN 'desktop' WHEN '2' THEN 'desktop' WHEN '3' THEN 'mobile' WHEN '4' THEN 'mobile' ELSE 'other' END AS product_line, CASE open_type WHEN 'month' THEN 'monthly' WHEN 'year' THEN 'yearly' ELSE 'other' END AS subscribe_type,
       count(DISTINCT id) AS orders, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(origin_amount) AS DECIMAL(20,2)) AS list_revenue
FROM o GROUP BY ALL
