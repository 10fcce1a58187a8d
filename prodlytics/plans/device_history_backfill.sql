-- New, last-seen and first-active device totals for every past period of the
-- latest state.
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
                                 AND y.day = a1.vday)
SELECT 'new' AS metric, 'day' AS grain, first_active AS stat_date,
       CAST(first_active AS VARCHAR) AS show_date, dev_type, app_version, count(*) AS count
FROM s1 WHERE app_version IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'new' AS metric, 'week' AS grain, CAST(date_trunc('week', first_active) AS DATE) AS stat_date,
       CAST(CAST(date_trunc('week', first_active) AS DATE) AS VARCHAR) || '~' || CAST(CAST(CAST(date_trunc('week', first_active) AS DATE) + 6 AS DATE) AS VARCHAR) AS show_date, dev_type, app_version, count(*) AS count
FROM s1 WHERE app_version IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'new' AS metric, 'month' AS grain, CAST(date_trunc('month', first_active) AS DATE) AS stat_date,
       CAST(CAST(date_trunc('month', first_active) AS DATE) AS VARCHAR) || '~' || CAST(last_day(CAST(date_trunc('month', first_active) AS DATE)) AS VARCHAR) AS show_date, dev_type, app_version, count(*) AS count
FROM s1 WHERE app_version IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'last_seen' AS metric, 'day' AS grain, last_active AS stat_date,
       CAST(last_active AS VARCHAR) AS show_date, dev_type, app_version, count(*) AS count
FROM s1 WHERE app_version IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'last_seen' AS metric, 'week' AS grain, CAST(date_trunc('week', last_active) AS DATE) AS stat_date,
       CAST(CAST(date_trunc('week', last_active) AS DATE) AS VARCHAR) || '~' || CAST(CAST(CAST(date_trunc('week', last_active) AS DATE) + 6 AS DATE) AS VARCHAR) AS show_date, dev_type, app_version, count(*) AS count
FROM s1 WHERE app_version IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'last_seen' AS metric, 'month' AS grain, CAST(date_trunc('month', last_active) AS DATE) AS stat_date,
       CAST(CAST(date_trunc('month', last_active) AS DATE) AS VARCHAR) || '~' || CAST(last_day(CAST(date_trunc('month', last_active) AS DATE)) AS VARCHAR) AS show_date, dev_type, app_version, count(*) AS count
FROM s1 WHERE app_version IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'total_seed', 'day', first_active, CAST(first_active AS VARCHAR), dev_type,
       app_version, count(*) FROM s1 WHERE app_version IS NOT NULL GROUP BY ALL
