-- Launches and crashes per version; a crash belongs to the version launched last before it.
WITH l AS (
  SELECT DISTINCT product || '_' || platform AS dev_type, devid, log_time, params['app_version'] AS v
  FROM client_log WHERE logitem = 'app_launch' AND devid IS NOT NULL AND log_time IS NOT NULL),
c AS (
  SELECT DISTINCT product || '_' || platform AS dev_type, devid, log_time
  FROM client_log WHERE logitem = 'crash_report' AND devid IS NOT NULL AND log_time IS NOT NULL),
known AS (SELECT dev_type, devid, log_time, max(v) AS v FROM l WHERE v IS NOT NULL GROUP BY ALL),
a AS (SELECT c.*, k.v FROM c ASOF LEFT JOIN known k
      ON c.dev_type = k.dev_type AND c.devid = k.devid AND c.log_time >= k.log_time),
u AS (SELECT dev_type, v, 1 AS launch, 0 AS crash, NULL AS d FROM l
      UNION ALL SELECT dev_type, v, 0, 1, devid FROM a)
SELECT dev_type, v AS app_version, CAST(sum(launch) AS BIGINT) AS launches, CAST(sum(crash) AS BIGINT) AS crashes,
       count(DISTINCT d) AS crashed_devices,
       CASE WHEN sum(launch) > 0 THEN sum(crash) / sum(launch) END AS crash_rate
FROM u GROUP BY dev_type, v
