-- Sessions of each device: a pause of more than 30 minutes starts a new one.
WITH e AS (
  SELECT product || '_' || platform AS dev_type, devid, log_time FROM client_log
  WHERE devid <> '00000000000000000000000000000000' AND CAST(log_time AS DATE) BETWEEN day - 7 AND day),
n AS (SELECT *, log_time - lag(log_time) OVER w <= INTERVAL 30 MINUTE AS goes_on FROM e
      WINDOW w AS (PARTITION BY dev_type, devid ORDER BY log_time)),
s AS (SELECT *, count(*) FILTER (WHERE goes_on IS NOT true) OVER (
        PARTITION BY dev_type, devid ORDER BY log_time ROWS UNBOUNDED PRECEDING) AS number FROM n)
SELECT dev_type, devid, min(log_time) AS session_start, max(log_time) AS session_end, count(*) AS events
FROM s GROUP BY dev_type, devid, number
