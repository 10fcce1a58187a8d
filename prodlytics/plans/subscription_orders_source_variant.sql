-- Orders paid or paid on behalf, NULL channel when unknown, constant product version.
WITH mem AS (
  SELECT uid AS m_uid, arg_max(spread_origin, id) AS spread_origin FROM member_snapshots
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM member_snapshots) GROUP BY uid),
ch AS (SELECT code, name FROM code_lookup WHERE kind = 'channel')
SELECT o.id, o.uid, CASE pay_origin WHEN '1' THEN 'desktop' WHEN '2' THEN 'desktop' WHEN '3' THEN 'mobile' WHEN '4' THEN 'mobile' ELSE 'other' END AS product_line, ch.name AS channel,
       CASE open_type WHEN 'month' THEN 'monthly' WHEN 'year' THEN 'yearly' ELSE 'other' END AS subscribe_type, '0' AS product_version, CASE type WHEN '2' THEN 'premium' WHEN '3' THEN 'supreme vip' WHEN '4' THEN 'enterprise' ELSE 'other' END AS member_class,
       CASE pay_origin WHEN '1' THEN 'windows' WHEN '2' THEN 'windows' WHEN '3' THEN 'ios' WHEN '4' THEN 'android' ELSE 'other' END AS os_platform, CASE pay_method WHEN '1' THEN 'wallet_a' WHEN '2' THEN 'wallet_b' WHEN '3' THEN 'no_payment' WHEN '4' THEN 'mini_program' WHEN '5' THEN 'app_store' ELSE 'other' END AS payment_method, order_no, amount, origin_amount,
       strftime(make_timestamp((inputtime + 28800) * 1000000), '%Y-%m-%d %H:%M:%S') AS inputtime
FROM sub_orders o LEFT JOIN mem ON mem.m_uid = o.uid LEFT JOIN ch ON ch.code = mem.spread_origin
WHERE o.status IN ('10', '20')
