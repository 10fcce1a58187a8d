-- Running device totals by first-active day for every day up to the latest log day.
WITH p AS (SELECT max(day) AS d FROM client_log),
dd1 AS (
  SELECT product || '_' || platform AS dev_type, devid, day,
         min(params['product_id']) AS pid, max(params['app_version']) AS ver
  FROM client_log WHERE logitem = 'app_launch' AND devid IS NOT NULL AND day <= (SELECT d FROM p)
  GROUP BY ALL),
a1 AS (SELECT dev_type, devid, min(day) AS fa, max(day) AS la,
              max(day) FILTER (WHERE ver IS NOT NULL) AS vday
       FROM dd1 GROUP BY dev_type, devid),
s1 AS (SELECT a1.dev_type, a1.devid, a1.fa AS first_active, a1.la AS last_active,
              y.ver AS app_version
       FROM a1 LEFT JOIN dd1 y ON y.dev_type = a1.dev_type AND y.devid = a1.devid
                                 AND y.day = a1.vday),
g AS (SELECT dev_type, app_version, min(first_active) AS start FROM s1
      WHERE app_version IS NOT NULL GROUP BY ALL),
cal AS (SELECT g.dev_type, g.app_version, CAST(x.generate_series AS DATE) AS stat_date
        FROM g, generate_series(g.start, (SELECT d FROM p), INTERVAL 1 DAY) x)
SELECT cal.stat_date, CAST(cal.stat_date AS VARCHAR) AS show_date, cal.dev_type, cal.app_version,
       (SELECT count(*) FROM s1 WHERE s1.dev_type = cal.dev_type
          AND s1.app_version = cal.app_version AND s1.first_active <= cal.stat_date) AS count
FROM cal
