-- Device state after every launch has arrived: version and product id of the latest day
-- that carries one.
WITH dd AS (
  SELECT product || '_' || platform AS dev_type, devid, day,
         min(params['product_id']) AS pid, max(params['app_version']) AS ver
  FROM client_log WHERE logitem = 'app_launch' AND devid IS NOT NULL GROUP BY ALL),
a AS (SELECT dev_type, devid, min(day) AS fa, max(day) AS la,
             max(day) FILTER (WHERE pid IS NOT NULL) AS pday,
             max(day) FILTER (WHERE ver IS NOT NULL) AS vday
      FROM dd GROUP BY dev_type, devid)
SELECT a.dev_type, a.devid, a.fa AS first_active, a.la AS last_active,
       x.pid AS product_id, y.ver AS app_version
FROM a
LEFT JOIN dd x ON x.dev_type = a.dev_type AND x.devid = a.devid AND x.day = a.pday
LEFT JOIN dd y ON y.dev_type = a.dev_type AND y.devid = a.devid AND y.day = a.vday
