-- Funnel per day and site code over the whole log, signed-in users as visitors.
WITH w AS (SELECT day, CASE WHEN cid = 10701 THEN 'www' WHEN cid = 10702 THEN 'de' WHEN cid = 10703 THEN 'fr' WHEN cid = 10704 THEN 'jp' WHEN cid = 10705 THEN 'es' WHEN cid = 10706 THEN 'it' WHEN cid = 10707 THEN 'pt' END AS site_type, wsid,
             ends_with(url, 'plan.html') AS pl, contains(url, '/pay/checkout.html') AS ch
           FROM web_log),
ws AS (SELECT day, site_type,
         count(wsid) FILTER (WHERE pl) AS plan_num, count(DISTINCT wsid) FILTER (WHERE pl) AS plan_user_num,
         count(wsid) FILTER (WHERE ch) AS checkout_num, count(DISTINCT wsid) FILTER (WHERE ch) AS checkout_user_num
       FROM w WHERE site_type IS NOT NULL AND (pl OR ch) GROUP BY ALL),
o AS (SELECT CAST(DATE '1970-01-01' + CAST(floor(inputtime / 86400) AS INTEGER) AS DATE) AS day, CASE WHEN from_site = '24' THEN 'www' WHEN from_site = '25' THEN 'de' WHEN from_site = '26' THEN 'fr' WHEN from_site = '27' THEN 'jp' WHEN from_site = '28' THEN 'es' WHEN from_site = '29' THEN 'it' WHEN from_site = '30' THEN 'pt' END AS site_type, order_no, status FROM web_orders
      WHERE origin = '2' AND from_site IN ('24','25','26','27','28','29','30')),
os AS (SELECT day, site_type, count(*) AS generate_num,
         count(DISTINCT order_no) FILTER (WHERE status IN ('10', '20')) AS succeed_num,
         count(DISTINCT order_no) FILTER (WHERE status = '40') AS failed_num,
         count(DISTINCT order_no) FILTER (WHERE status IN ('1', '50')) AS unpaid_num
       FROM o GROUP BY ALL)
SELECT 'editor' AS product, day, site_type, plan_num, plan_user_num, checkout_num, checkout_user_num,
       generate_num, succeed_num, failed_num, unpaid_num,
       CAST((20000*(succeed_num) + (succeed_num + failed_num)) // nullif(2*(succeed_num + failed_num), 0) AS DOUBLE) / 10000 AS pay_succeed_rate,
       CAST((20000*(succeed_num) + (generate_num)) // nullif(2*(generate_num), 0) AS DOUBLE) / 10000 AS pay_convert_rate,
       CAST((200*(checkout_num) + (checkout_user_num)) // nullif(2*(checkout_user_num), 0) AS DOUBLE) / 100 AS checkouts_per_visitor
FROM ws JOIN os USING (day, site_type)
