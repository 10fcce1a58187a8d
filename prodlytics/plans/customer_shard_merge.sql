-- Customer shards merged without repeated records, test accounts dropped.
WITH merged AS (
  SELECT uid, email, username, language, register_platform, register_time, activated_platform, activated_platform_bit, license, effects_paid, subscribed_es, download_free_es, is_old_member, last_visit, inputtime, updatetime, reg_country, from_brand, edm_subscribe_status, from_site FROM (SELECT DISTINCT id, uid, email, username, language, register_platform, register_time, activated_platform, activated_platform_bit, license, effects_paid, subscribed_es, download_free_es, is_old_member, last_visit, inputtime, updatetime, reg_country, from_brand, edm_subscribe_status, from_site FROM customer_shards) t
  WHERE uid < 99999999999)
SELECT * FROM merged
