-- Plan and checkout views and visitors per day and site code over the whole web log.
WITH w AS (
  SELECT day, CASE WHEN cid = 10701 THEN 'www' WHEN cid = 10702 THEN 'de' WHEN cid = 10703 THEN 'fr'
                   WHEN cid = 10704 THEN 'jp' WHEN cid = 10705 THEN 'es' WHEN cid = 10706 THEN 'it'
                   WHEN cid = 10707 THEN 'pt' END AS site_type, devid,
         ends_with(url, 'plan.html') AS pl, contains(url, '/pay/checkout.html') AS ch
  FROM web_log)
SELECT day, site_type,
  count(devid) FILTER (WHERE pl) AS plan_views, count(DISTINCT devid) FILTER (WHERE pl) AS plan_visitors,
  count(devid) FILTER (WHERE ch) AS checkout_views, count(DISTINCT devid) FILTER (WHERE ch) AS checkout_visitors
FROM w WHERE site_type IS NOT NULL AND (pl OR ch) GROUP BY ALL
