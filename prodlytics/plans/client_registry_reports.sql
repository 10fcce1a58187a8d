-- Registry of devices by platform from launches before the latest log day, with
-- totals and new / last-seen counts at three grains.
WITH p AS (SELECT max(day) AS d FROM client_log),
r AS (SELECT platform, devid, max(params['app_version']) AS version,
             min(day) AS first_active, max(day) AS last_active
      FROM client_log WHERE logitem = 'app_launch' AND devid IS NOT NULL
        AND day < (SELECT d FROM p) GROUP BY platform, devid)
SELECT 'total' AS metric, 'day' AS grain, (SELECT d FROM p) - 1 AS stat_date,
       CAST((SELECT d FROM p) - 1 AS VARCHAR) AS show_date, platform AS dev_type,
       version AS app_version, count(*) AS count
FROM r WHERE version IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'new', 'day', first_active, CAST(first_active AS VARCHAR), platform, version, count(*)
FROM r WHERE version IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'new', 'week', CAST(date_trunc('week', first_active) AS DATE), CAST(CAST(date_trunc('week', first_active) AS DATE) AS VARCHAR) || '~' || CAST(CAST(CAST(date_trunc('week', first_active) AS DATE) + 6 AS DATE) AS VARCHAR), platform, version, count(*)
FROM r WHERE version IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'new', 'month', CAST(date_trunc('month', first_active) AS DATE), CAST(CAST(date_trunc('month', first_active) AS DATE) AS VARCHAR) || '~' || CAST(last_day(CAST(date_trunc('month', first_active) AS DATE)) AS VARCHAR), platform, version, count(*)
FROM r WHERE version IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'last_seen', 'day', last_active, CAST(last_active AS VARCHAR), platform, version, count(*)
FROM r WHERE version IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'last_seen', 'week', CAST(date_trunc('week', last_active) AS DATE), CAST(CAST(date_trunc('week', last_active) AS DATE) AS VARCHAR) || '~' || CAST(CAST(CAST(date_trunc('week', last_active) AS DATE) + 6 AS DATE) AS VARCHAR), platform, version, count(*)
FROM r WHERE version IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'last_seen', 'month', CAST(date_trunc('month', last_active) AS DATE), CAST(CAST(date_trunc('month', last_active) AS DATE) AS VARCHAR) || '~' || CAST(last_day(CAST(date_trunc('month', last_active) AS DATE)) AS VARCHAR), platform, version, count(*)
FROM r WHERE version IS NOT NULL GROUP BY ALL
