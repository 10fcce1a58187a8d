-- Distinct client log rows that name a device or an account, under the day they happened.
WITH r AS (SELECT DISTINCT devid, wsid, logtype, logitem, product, platform, log_time, day,
             list_sort(map_entries(params)) AS p
           FROM client_log WHERE coalesce(devid, '') <> '' OR coalesce(wsid, '') <> ''),
e AS (SELECT *, DATE '1970-01-01' + floor(epoch(log_time) / 86400)::INT AS utc_day FROM r)
SELECT CASE WHEN utc_day BETWEEN day - 30 AND day THEN utc_day ELSE day END AS event_day, day AS arrival_day,
       devid, wsid, logtype, logitem, product, platform,
       list_filter(p, lambda x: x.key = 'app_version')[1].value AS app_version, log_time
FROM e
