-- Order-line fact: product, billing, country, version, channel, customer and segment attributes.
WITH seg AS (
  SELECT uid, count(order_no) AS purchase_frequency,
         CASE WHEN count(order_no) = 0 THEN 0 WHEN count(order_no) = 1 THEN 1 ELSE 2 END AS trade_status,
         DATE '2024-04-01' - CAST(DATE '1970-01-01' + CAST(floor(max(CASE WHEN regexp_full_match(inputtime, '-?[0-9]{1,18}') THEN CAST(inputtime AS BIGINT) END) / 86400) AS INTEGER) AS DATE) AS r
  FROM order_lines WHERE uid > 0 GROUP BY uid),
segments AS (
  SELECT uid, purchase_frequency, CAST(trade_status AS INTEGER) AS trade_status,
         CASE WHEN r BETWEEN 3 AND 7 THEN '3-7' WHEN r BETWEEN 8 AND 10 THEN '8-10'
              WHEN r BETWEEN 11 AND 30 THEN '11-30' WHEN r BETWEEN 31 AND 90 THEN '31-90'
              WHEN r BETWEEN 91 AND 180 THEN '91-180' WHEN r BETWEEN 181 AND 365 THEN '181-365'
              WHEN r > 365 THEN 'over 365' ELSE 'other' END AS recency_band
  FROM seg), merged AS (
  SELECT DISTINCT ON (uid) uid, email, username, language, register_platform, register_time, activated_platform, activated_platform_bit, license, effects_paid, subscribed_es, download_free_es, is_old_member, last_visit, inputtime, updatetime, reg_country, from_brand, edm_subscribe_status, from_site FROM (SELECT DISTINCT id, uid, email, username, language, register_platform, register_time, activated_platform, activated_platform_bit, license, effects_paid, subscribed_es, download_free_es, is_old_member, last_visit, inputtime, updatetime, reg_country, from_brand, edm_subscribe_status, from_site FROM customer_shards) t
  WHERE uid < 99999999999
  ORDER BY uid, email DESC NULLS LAST, language DESC NULLS LAST, register_platform DESC NULLS LAST,
           register_time DESC NULLS LAST, activated_platform DESC NULLS LAST, license DESC NULLS LAST,
           effects_paid DESC NULLS LAST, subscribed_es DESC NULLS LAST, download_free_es DESC NULLS LAST,
           edm_subscribe_status DESC NULLS LAST), pdim AS (
  SELECT DISTINCT ON (p.product_id) p.product_id, p.name, b.name AS brand_name, l.name AS language_name,
         CASE left(p.product_num, 1) WHEN '1' THEN 'win' WHEN '2' THEN 'mac' WHEN '3' THEN 'mobile'
              WHEN '5' THEN 'other' ELSE 'retired' END AS platform, c.name AS category_name
  FROM products p
  JOIN code_lookup b ON b.kind = 'brand' AND b.code = p.brand_id
  JOIN code_lookup l ON l.kind = 'language' AND l.code = p.language_id
  JOIN code_lookup c ON c.kind = 'category' AND c.code = p.category_id
  ORDER BY p.product_id, p.name DESC, brand_name DESC, language_name DESC, platform DESC, category_name DESC),
bill AS (
  SELECT DISTINCT ON (b.order_num, b.product_id)
         b.order_num, b.product_id AS b_product, b.version_id, b.license AS license_type,
         c.short_name AS country_short_name, b.origin AS payment,
         sum(b.commission) OVER pair AS commission, sum(b.tax) OVER pair AS tax
  FROM billing b
  JOIN (SELECT DISTINCT short_name FROM code_lookup WHERE kind = 'country') c ON upper(b.country) = c.short_name
  WINDOW pair AS (PARTITION BY b.order_num, b.product_id)
  ORDER BY b.order_num, b.product_id, b.version_id DESC NULLS LAST, b.license DESC NULLS LAST,
           country_short_name DESC, payment DESC NULLS LAST),
versions AS (SELECT code, max(name) AS name FROM code_lookup WHERE kind = 'version' GROUP BY code),
countries AS (SELECT short_name, max(name) AS name FROM code_lookup WHERE kind = 'country_local' GROUP BY ALL),
channels AS (SELECT order_id, max(channel_type) AS channel_type FROM order_channels GROUP BY ALL),
lines AS (SELECT *, row_number() OVER (PARTITION BY trade_no, product_id ORDER BY id) = 1 AS first_of_trade
          FROM (SELECT DISTINCT * FROM order_lines))
SELECT l.id, l.uid, 'marketing' AS department, l.product_id, d.name, d.brand_name, d.language_name,
       d.platform, bill.payment, d.category_name AS product_line, bill.country_short_name,
       bill.license_type, oc.channel_type, cl.name AS country_cn,
       d.category_name || v.name AS product_version, l.amount, l.actual_amount, l.origin_amount,
       CASE WHEN l.first_of_trade THEN bill.commission END, CASE WHEN l.first_of_trade THEN bill.tax END, l.order_no, l.trade_no, l.inputtime, m.email, m.language,
       m.register_platform, m.register_time, m.activated_platform, m.license, m.effects_paid,
       m.subscribed_es, m.download_free_es, m.edm_subscribe_status, s.purchase_frequency,
       s.trade_status, s.recency_band
FROM lines l
LEFT JOIN pdim d ON d.product_id = l.product_id
LEFT JOIN bill ON bill.order_num = l.trade_no AND bill.b_product = l.product_id
LEFT JOIN versions v ON v.code = bill.version_id
LEFT JOIN channels oc ON oc.order_id = l.id
LEFT JOIN countries cl ON cl.short_name = bill.country_short_name
LEFT JOIN merged m ON m.uid = l.uid
LEFT JOIN segments s ON s.uid = l.uid
