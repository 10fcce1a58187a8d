-- Devices whose weekly greatest version differs from their previous versioned week.
WITH w AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week, product || '_' || platform AS dev_type,
         devid, max(params['app_version']) AS v
  FROM client_log WHERE logitem = 'app_launch' AND devid IS NOT NULL
    AND params['app_version'] IS NOT NULL GROUP BY ALL),
m AS (SELECT week, dev_type, lag(v) OVER (PARTITION BY dev_type, devid ORDER BY week) AS from_version,
             v AS to_version FROM w)
SELECT week, dev_type, from_version, to_version, count(*) AS devices
FROM m WHERE from_version IS NOT NULL AND from_version <> to_version GROUP BY ALL
