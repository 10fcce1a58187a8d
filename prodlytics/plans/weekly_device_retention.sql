-- Weekly launch retention of device cohorts by week of first launch.
WITH dw AS (
  SELECT DISTINCT product || '_' || platform AS dev_type, devid,
         CAST(date_trunc('week', day) AS DATE) AS week
  FROM client_log WHERE logitem = 'app_launch' AND devid IS NOT NULL),
c AS (SELECT dev_type, devid, min(week) AS cohort_week FROM dw GROUP BY ALL),
r AS (SELECT c.dev_type, c.cohort_week, CAST((dw.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
             count(*) AS retained
      FROM dw JOIN c USING (dev_type, devid) GROUP BY ALL),
z AS (SELECT dev_type, cohort_week, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT r.dev_type, r.cohort_week, r.week_offset, z.cohort_size, r.retained,
       r.retained / z.cohort_size AS rate
FROM r JOIN z USING (dev_type, cohort_week)
