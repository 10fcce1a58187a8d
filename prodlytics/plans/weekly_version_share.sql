-- Share of each week's launching devices per app version and device type.
WITH w AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week, product || '_' || platform AS dev_type,
         devid, max(params['app_version']) AS app_version
  FROM client_log WHERE logitem = 'app_launch' AND devid IS NOT NULL
    AND params['app_version'] IS NOT NULL GROUP BY ALL),
c AS (SELECT week, dev_type, app_version, count(*) AS devices FROM w GROUP BY ALL)
SELECT week, dev_type, app_version, devices,
       devices / sum(devices) OVER (PARTITION BY week, dev_type) AS share
FROM c
