-- Device state from every launch up to the latest log day: greatest version ever seen.
WITH p AS (SELECT max(day) AS d FROM client_log),
l AS (
  SELECT product || '_' || platform AS dev_type, devid, day,
         params['product_id'] AS product_id, params['app_version'] AS app_version
  FROM client_log WHERE logitem = 'app_launch' AND devid IS NOT NULL
    AND day <= (SELECT d FROM p))
SELECT dev_type, devid, min(day) AS first_active, max(day) AS last_active,
       min(product_id) AS product_id, max(app_version) AS app_version,
       (SELECT d FROM p) AS day
FROM l GROUP BY dev_type, devid
