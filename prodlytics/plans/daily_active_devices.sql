-- Past daily active devices by type and the greatest version each launched that day.
WITH d AS (
  SELECT day, product || '_' || platform AS dev_type, devid, max(params['app_version']) AS v
  FROM client_log WHERE logitem = 'app_launch' AND devid IS NOT NULL GROUP BY ALL)
SELECT day, dev_type, v AS app_version, count(*) AS devices FROM d WHERE v IS NOT NULL GROUP BY ALL
