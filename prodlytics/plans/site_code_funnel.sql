-- Funnel per site code for the day, trailing week and month to date of the latest web log day.
WITH p AS (SELECT max(day) AS d FROM web_log),
g AS (SELECT 'day' AS date_type, (SELECT d FROM p) AS s, (SELECT d FROM p) AS e
      UNION ALL SELECT 'trailing_week', (SELECT d FROM p) - 6, (SELECT d FROM p)
      UNION ALL SELECT 'month_to_date', CAST(date_trunc('month', (SELECT d FROM p)) AS DATE), (SELECT d FROM p)),
w AS (SELECT g.date_type, g.s, g.e, CASE WHEN cid = 10701 THEN 'www' WHEN cid = 10702 THEN 'de' WHEN cid = 10703 THEN 'fr' WHEN cid = 10704 THEN 'jp' WHEN cid = 10705 THEN 'es' WHEN cid = 10706 THEN 'it' WHEN cid = 10707 THEN 'pt' END AS site_type, devid,
             ends_with(url, 'plan.html') AS pl, contains(url, '/pay/checkout.html') AS ch
      FROM web_log JOIN g ON web_log.day BETWEEN g.s AND g.e),
ws AS (SELECT date_type, s, e, site_type,
         count(devid) FILTER (WHERE pl) AS plan_num, count(DISTINCT devid) FILTER (WHERE pl) AS plan_user_num,
         count(devid) FILTER (WHERE ch) AS checkout_num, count(DISTINCT devid) FILTER (WHERE ch) AS checkout_user_num
       FROM w WHERE site_type IS NOT NULL AND (pl OR ch) GROUP BY ALL),
o AS (SELECT g.date_type, CASE WHEN from_site = '24' THEN 'www' WHEN from_site = '25' THEN 'de' WHEN from_site = '26' THEN 'fr' WHEN from_site = '27' THEN 'jp' WHEN from_site = '28' THEN 'es' WHEN from_site = '29' THEN 'it' WHEN from_site = '30' THEN 'pt' END AS site_type, order_no, status
      FROM web_orders JOIN g ON CAST(DATE '1970-01-01' + CAST(floor(inputtime / 86400) AS INTEGER) AS DATE) BETWEEN g.s AND g.e WHERE origin = '2' AND from_site IN ('24','25','26','27','28','29','30')),
os AS (SELECT date_type, site_type, count(DISTINCT order_no) AS generate_num,
         count(DISTINCT order_no) FILTER (WHERE status IN ('10', '20')) AS succeed_num,
         count(DISTINCT order_no) FILTER (WHERE status = '40') AS failed_num,
         count(DISTINCT order_no) FILTER (WHERE status IN ('1', '50')) AS unpaid_num
       FROM o GROUP BY ALL)
SELECT ws.s AS stat_date,
       CASE WHEN ws.date_type = 'day' THEN CAST(ws.s AS VARCHAR)
            ELSE CAST(ws.s AS VARCHAR) || '~' || CAST(ws.e AS VARCHAR) END AS show_date,
       ws.date_type, 'editor' AS product, ws.site_type, plan_num, plan_user_num, checkout_num,
       checkout_user_num, generate_num, succeed_num, failed_num, unpaid_num,
       CAST((20000*(succeed_num) + (succeed_num + failed_num)) // nullif(2*(succeed_num + failed_num), 0) AS DOUBLE) / 10000 AS pay_succeed_rate,
       CAST((20000*(succeed_num) + (generate_num)) // nullif(2*(generate_num), 0) AS DOUBLE) / 10000 AS pay_convert_rate
FROM ws JOIN os USING (date_type, site_type)
