-- Period start and label of each log day for day, week, shifted week and month.
WITH days AS (SELECT DISTINCT day FROM client_log)
SELECT day, 'day' AS grain, 0 AS week_shift, day AS stat_date, CAST(day AS VARCHAR) AS show_date FROM days
UNION ALL
SELECT day, 'week', 0, CAST(date_trunc('week', day) AS DATE),
       CAST(CAST(date_trunc('week', day) AS DATE) AS VARCHAR) || '~' || CAST(CAST(date_trunc('week', day) AS DATE) + 6 AS VARCHAR) FROM days
UNION ALL
SELECT day, 'week', 1, CAST(date_trunc('week', day - 1) AS DATE),
       CAST(CAST(date_trunc('week', day - 1) AS DATE) AS VARCHAR) || '~' || CAST(CAST(date_trunc('week', day - 1) AS DATE) + 6 AS VARCHAR) FROM days
UNION ALL
SELECT day, 'month', 0, CAST(date_trunc('month', day) AS DATE),
       CAST(CAST(date_trunc('month', day) AS DATE) AS VARCHAR) || '~' || CAST(last_day(day) AS VARCHAR) FROM days
