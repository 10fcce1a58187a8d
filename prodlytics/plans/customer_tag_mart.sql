-- Merged customers with local country name and purchase segments as of 2024-04-01.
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
  SELECT uid, email, username, language, register_platform, register_time, activated_platform, activated_platform_bit, license, effects_paid, subscribed_es, download_free_es, is_old_member, last_visit, inputtime, updatetime, reg_country, from_brand, edm_subscribe_status, from_site FROM (SELECT DISTINCT id, uid, email, username, language, register_platform, register_time, activated_platform, activated_platform_bit, license, effects_paid, subscribed_es, download_free_es, is_old_member, last_visit, inputtime, updatetime, reg_country, from_brand, edm_subscribe_status, from_site FROM customer_shards) t
  WHERE uid < 99999999999),
cl AS (SELECT short_name, name FROM code_lookup WHERE kind = 'country_local')
SELECT m.uid AS id, m.uid, m.email, m.username, m.language, m.register_platform, m.register_time, m.activated_platform, m.activated_platform_bit, m.license, m.effects_paid, m.subscribed_es, m.download_free_es, m.is_old_member, m.last_visit, m.inputtime, m.updatetime, m.reg_country, m.from_brand, m.edm_subscribe_status, m.from_site, cl.name AS country_cn,
       s.purchase_frequency, s.trade_status, s.recency_band
FROM merged m JOIN segments s ON s.uid = m.uid
LEFT JOIN cl ON upper(m.reg_country) = upper(cl.short_name)
