-- Per-day data-quality counts of the raw client log.
WITH r AS (
  SELECT *, CAST(DATE '1970-01-01' + CAST(floor(epoch(log_time) / 86400) AS INTEGER) AS DATE) AS ev,
         list_sort(map_entries(params)) AS kv
  FROM client_log),
d AS (SELECT devid, wsid, logtype, logitem, kv, product, platform, log_time, day, count(*) AS n
      FROM r GROUP BY ALL),
hot AS (SELECT day, max(c) AS h FROM (SELECT day, devid, count(*) AS c FROM client_log
        WHERE devid IS NOT NULL GROUP BY ALL) t GROUP BY day)
SELECT r.day, count(*) AS rows,
  count(*) - (SELECT count(*) FROM d WHERE d.day = r.day) AS repeated_rows,
  count(*) FILTER (WHERE devid IS NULL) AS null_devid,
  count(*) FILTER (WHERE wsid IS NULL) AS null_wsid,
  count(*) FILTER (WHERE r.day - ev BETWEEN 1 AND 30) AS late_rows,
  count(*) FILTER (WHERE log_time IS NULL OR r.day - ev < 0 OR r.day - ev > 30) AS bad_clock_rows,
  count(*) FILTER (WHERE logitem = 'app_launch') AS launch_rows,
  coalesce(max(hot.h), 0) / count(*) AS hot_device_share
FROM r LEFT JOIN hot ON hot.day = r.day
GROUP BY r.day
