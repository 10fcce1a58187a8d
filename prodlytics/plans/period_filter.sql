-- Rows of each reporting period of every run date among the log days.
WITH days AS (SELECT DISTINCT day AS d FROM client_log),
p AS (
  SELECT d AS run_date, 'day' AS kind, d AS s, d AS e FROM days
  UNION ALL SELECT d, 'week_from', d, d + 6 FROM days
  UNION ALL SELECT d, 'month_from', d, last_day(d) FROM days
  UNION ALL SELECT d, 'previous_day', d - 1, d - 1 FROM days
  UNION ALL SELECT d, 'previous_week', d - 7, d - 1 FROM days
  UNION ALL SELECT d, 'previous_month', CAST(date_trunc('month', d) - INTERVAL 1 MONTH AS DATE),
                   CAST(date_trunc('month', d) - INTERVAL 1 DAY AS DATE) FROM days
  UNION ALL SELECT d, 'trailing_week', d - 6, d FROM days
  UNION ALL SELECT d, 'month_to_date', CAST(date_trunc('month', d) AS DATE), d FROM days),
c AS (SELECT day, count(*) AS n FROM client_log GROUP BY day)
SELECT run_date, kind, CAST(s AS DATE) AS start_date, CAST(e AS DATE) AS end_date,
       CAST(coalesce((SELECT sum(n) FROM c WHERE c.day BETWEEN p.s AND p.e), 0) AS BIGINT) AS rows
FROM p
