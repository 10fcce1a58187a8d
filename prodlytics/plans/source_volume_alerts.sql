-- Rows per source and day against the same weekdays of the four weeks before.
WITH r AS (
  SELECT 'client_log/' || product || '/' || platform AS series, day FROM client_log UNION ALL
  SELECT 'web_log/' || log_source, day FROM web_log UNION ALL
  SELECT 'web_orders', CAST(make_timestamp(inputtime * 1000000) AS DATE) FROM web_orders UNION ALL
  SELECT 'member_snapshots', snapshot_date FROM member_snapshots),
c AS (SELECT series, day, count(*) AS n FROM r WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' GROUP BY ALL),
k AS (SELECT series, CAST(d AS DATE) AS day FROM (SELECT DISTINCT series FROM c),
      generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) t(d)),
v AS (SELECT k.series, k.day, coalesce(c.n, 0) AS row_count FROM k LEFT JOIN c USING (series, day)),
e AS (SELECT v.series, v.day, v.row_count,
             CASE WHEN count(o.day) = 4 THEN median(o.row_count) END AS expected
      FROM v LEFT JOIN v o ON o.series = v.series AND v.day - o.day IN (7, 14, 21, 28) GROUP BY ALL),
s AS (SELECT e.series, e.day, e.row_count, e.expected,
             CASE WHEN count(o.expected) = 28 THEN median(abs(o.row_count - o.expected)) END AS spread
      FROM e LEFT JOIN e o ON o.series = e.series AND e.day - o.day BETWEEN 1 AND 28 GROUP BY ALL)
SELECT *, coalesce(abs(row_count - expected) > 5 * spread AND abs(row_count - expected) > 0.1 * expected, false) AS unusual
FROM s
