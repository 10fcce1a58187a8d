-- The 20 most used effect names per week, ties at the cut kept.
WITH u AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week, params['effect_name_select'] AS name,
         count(*) AS uses
  FROM client_log
  WHERE logtype = 'export' AND logitem = 'effect_usage'
    AND params['effect_name_select'] IS NOT NULL AND params['effect_name_select'] <> ''
    AND params['effect_name_select'] <> 'null'
  GROUP BY ALL),
r AS (SELECT week, name, uses, CAST(rank() OVER (PARTITION BY week ORDER BY uses DESC) AS INTEGER) AS rank FROM u)
SELECT * FROM r WHERE rank <= 20
