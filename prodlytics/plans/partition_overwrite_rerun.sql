-- Full-build device state for 2024-03-01 and 2024-03-02; partition 2024-03-03 cleared.
WITH l AS (
  SELECT product || '_' || platform AS dev_type, devid, day,
         params['product_id'] AS product_id, params['app_version'] AS app_version
  FROM client_log WHERE logitem = 'app_launch' AND devid IS NOT NULL),
d AS (SELECT * FROM (VALUES (DATE '2024-03-01'), (DATE '2024-03-02')) t(d))
SELECT dev_type, devid, min(day) AS first_active, max(day) AS last_active,
       min(product_id) AS product_id, max(app_version) AS app_version, d.d AS day
FROM l JOIN d ON l.day <= d.d GROUP BY dev_type, devid, d.d
