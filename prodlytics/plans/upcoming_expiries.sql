-- Paying members of the latest snapshot due to expire within thirty days.
WITH n AS (SELECT max(snapshot_date) AS d FROM member_snapshots),
ch AS (SELECT code, name FROM code_lookup WHERE kind = 'channel'),
m AS (
  SELECT uid, CAST(DATE '1970-01-01' + CAST(floor((endtime + 28800) / 86400) AS INTEGER) AS DATE) AS expire_date, coalesce(ch.name, 'missing') AS channel,
         CASE vip_type WHEN '2' THEN 'premium' WHEN '3' THEN 'vip' WHEN '4' THEN 'enterprise' ELSE 'other' END AS expire_user_level, CASE pay_mode WHEN 'month' THEN 'monthly' WHEN 'year' THEN 'yearly' ELSE 'other' END AS expire_time_type
  FROM member_snapshots LEFT JOIN ch ON ch.code = spread_origin
  WHERE snapshot_date = (SELECT d FROM n) AND vip_type <> '1')
SELECT expire_date, channel, expire_user_level, expire_time_type, count(DISTINCT uid) AS members
FROM m WHERE expire_date BETWEEN (SELECT d FROM n) AND (SELECT d FROM n) + 30
GROUP BY ALL
