-- First and last login day per account up to the latest log day.
WITH p AS (SELECT max(day) AS d FROM client_log)
SELECT wsid, min(day) AS first_active, max(day) AS last_active, (SELECT d FROM p) AS day
FROM client_log
WHERE logtype = 'base' AND logitem = 'login_status' AND wsid IS NOT NULL
  AND day <= (SELECT d FROM p)
GROUP BY wsid
