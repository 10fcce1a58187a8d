-- Effect-parameter use flags per account and platform over the whole log.
SELECT wsid, platform,
  CAST(max(CASE WHEN params['audio_name_select'] IS NOT NULL AND params['audio_name_select'] <> 'null' THEN 1 ELSE 0 END) AS INTEGER) AS audio,
  CAST(max(CASE WHEN params['title_name_select'] IS NOT NULL AND params['title_name_select'] <> 'null' THEN 1 ELSE 0 END) AS INTEGER) AS title,
  CAST(max(CASE WHEN params['transition_name_select'] IS NOT NULL AND params['transition_name_select'] <> 'null' THEN 1 ELSE 0 END) AS INTEGER) AS transition,
  CAST(max(CASE WHEN params['effect_name_select'] IS NOT NULL AND params['effect_name_select'] <> 'null' THEN 1 ELSE 0 END) AS INTEGER) AS effect,
  CAST(max(CASE WHEN params['element_name_select'] IS NOT NULL AND params['element_name_select'] <> 'null' THEN 1 ELSE 0 END) AS INTEGER) AS element
FROM client_log
WHERE logtype = 'export' AND logitem = 'effect_usage' AND wsid IS NOT NULL
GROUP BY wsid, platform
