-- Sessions (pauses of at most 30 minutes) of March 2024 and of the three months up to it.
WITH e AS (
  SELECT DISTINCT wsid, platform, epoch_us(log_time) AS t FROM client_log
  WHERE wsid IS NOT NULL AND log_time IS NOT NULL),
f AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY wsid, platform ORDER BY t) <= 1800000000 THEN 0 ELSE 1 END AS s FROM e),
g AS (SELECT *, sum(s) OVER (PARTITION BY wsid, platform ORDER BY t) AS k FROM f),
x AS (
  SELECT wsid, platform, (max(t) - min(t)) // 1000000 AS n,
         CAST(date_trunc('month', make_timestamp(min(t))) AS DATE) AS m
  FROM g GROUP BY wsid, platform, k)
SELECT wsid, platform, CAST(coalesce(sum(n) FILTER (m = DATE '2024-03-01'), 0) AS BIGINT) AS last_1m_duration,
       count(*) FILTER (m = DATE '2024-03-01') AS last_1m_use_counts,
       count(*) AS last_3m_use_counts, DATE '2024-03-01' AS day
FROM x WHERE m BETWEEN DATE '2024-01-01' AND DATE '2024-03-01' GROUP BY wsid, platform
