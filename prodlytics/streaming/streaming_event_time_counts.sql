-- Client events per client-clock day and item, kept within seven days before arrival.
WITH r AS (SELECT logitem, day,
             CAST(DATE '1970-01-01' + CAST(floor(epoch(log_time) / 86400) AS INTEGER) AS DATE) AS ev
           FROM client_log WHERE log_time IS NOT NULL)
SELECT ev AS event_day, logitem, count(*) AS events FROM r WHERE ev BETWEEN day - 7 AND day GROUP BY ALL
