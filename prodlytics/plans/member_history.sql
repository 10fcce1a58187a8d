-- Runs of consecutive snapshots in which a member's tracked columns keep their values.
WITH d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n
           FROM (SELECT DISTINCT snapshot_date FROM member_snapshots)),
s AS (SELECT DISTINCT id, uid, vip_type, pay_mode, endtime, status, spread_origin, snapshot_date FROM member_snapshots),
r AS (SELECT s.*, n - row_number() OVER (
        PARTITION BY id, uid, vip_type, pay_mode, endtime, status, spread_origin ORDER BY n) AS run
      FROM s JOIN d USING (snapshot_date))
SELECT id, uid, vip_type, pay_mode, endtime, status, spread_origin, min(snapshot_date) AS valid_from,
       max(snapshot_date) AS valid_to,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM member_snapshots) AS is_current
FROM r GROUP BY id, uid, vip_type, pay_mode, endtime, status, spread_origin, run
