-- Daily-fold device state as of the latest log day: version and product id of the
-- latest launch day that carries one.
WITH p AS (SELECT max(day) AS d FROM client_log),
l AS (
  SELECT product || '_' || platform AS dev_type, devid, day,
         params['product_id'] AS product_id, params['app_version'] AS app_version
  FROM client_log WHERE logitem = 'app_launch' AND devid IS NOT NULL
    AND day <= (SELECT d FROM p)),
dd AS (SELECT dev_type, devid, day, min(product_id) AS pid, max(app_version) AS ver
       FROM l GROUP BY dev_type, devid, day),
a AS (SELECT dev_type, devid, min(day) AS fa, max(day) AS la,
             max(day) FILTER (WHERE pid IS NOT NULL) AS pday,
             max(day) FILTER (WHERE ver IS NOT NULL) AS vday
      FROM dd GROUP BY dev_type, devid)
SELECT a.dev_type, a.devid, a.fa AS first_active, a.la AS last_active,
       x.pid AS product_id, y.ver AS app_version, (SELECT d FROM p) AS day
FROM a
LEFT JOIN dd x ON x.dev_type = a.dev_type AND x.devid = a.devid AND x.day = a.pday
LEFT JOIN dd y ON y.dev_type = a.dev_type AND y.devid = a.devid AND y.day = a.vday
