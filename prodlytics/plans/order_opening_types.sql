-- Paid orders against the buyer's membership in the last snapshot before them.
WITH o AS (SELECT DISTINCT id, uid, type AS order_type, inputtime FROM sub_orders WHERE status = '20'),
taken AS (SELECT DISTINCT snapshot_date, epoch(snapshot_date)::BIGINT + 3600 AS taken_at FROM member_snapshots),
l AS (SELECT o.*, (SELECT max(snapshot_date) FROM taken WHERE taken_at < o.inputtime) AS snapshot_date FROM o),
m AS (SELECT snapshot_date, uid, arg_max(vip_type, id) AS member_type, arg_max(endtime, id) AS member_until
      FROM member_snapshots GROUP BY ALL)
SELECT l.id, l.uid, l.order_type, m.member_type, m.member_until,
       CASE WHEN m.member_type IS NULL THEN NULL WHEN m.member_type = '1' THEN '1'
            WHEN l.order_type IN ('2', '3', '4') AND m.member_type IN ('2', '3', '4') AND l.order_type > m.member_type THEN '3'
            ELSE '2' END AS opening_type
FROM l LEFT JOIN m USING (snapshot_date, uid)
