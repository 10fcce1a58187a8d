-- Per-account feature-use labels of the latest log day.
WITH p AS (SELECT max(day) AS d FROM client_log),
r AS (SELECT * FROM client_log WHERE day = (SELECT d FROM p) AND wsid IS NOT NULL),
f AS (SELECT wsid,
        logtype = 'export' AND logitem = 'effect_usage' AS pe,
        logtype = 'screen' AND logitem IN ('video_property', 'audio_property', 'image_property',
          'effect_property', 'transition_property', 'text_property', 'advanced_text_edit', 'crop',
          'advanced_color_tuning') AS ne,
        logtype = 'export' AND logitem = 'export_success' AS xe,
        logtype = 'export' AND logitem = 'export_format'
          AND params['export_type'] IN ('VidHub', 'ClipNest') AS se,
        logtype, logitem, params FROM r)
SELECT wsid,
  count(*) FILTER (WHERE xe) AS export_count,
  CAST(max(CASE WHEN se THEN 1 ELSE 0 END) AS INTEGER) AS ever_export_video_site,
  CAST(max(CASE WHEN logtype = 'screen' AND logitem = 'video_property' THEN 1 ELSE 0 END) AS INTEGER) AS ever_use_video_panel,
  CAST(max(CASE WHEN logtype = 'screen' AND logitem = 'audio_property' THEN 1 ELSE 0 END) AS INTEGER) AS ever_use_audio_panel,
  CAST(max(CASE WHEN logtype = 'screen' AND logitem = 'image_property' THEN 1 ELSE 0 END) AS INTEGER) AS ever_use_image_panel,
  CAST(max(CASE WHEN logtype = 'screen' AND logitem = 'effect_property' THEN 1 ELSE 0 END) AS INTEGER) AS ever_use_effect_panel,
  CAST(max(CASE WHEN logtype = 'screen' AND logitem = 'transition_property' THEN 1 ELSE 0 END) AS INTEGER) AS ever_use_transition_panel,
  CAST(max(CASE WHEN logtype = 'screen' AND logitem = 'text_property' THEN 1 ELSE 0 END) AS INTEGER) AS ever_use_text_panel,
  CAST(max(CASE WHEN logtype = 'screen' AND logitem = 'advanced_text_edit' THEN 1 ELSE 0 END) AS INTEGER) AS ever_use_advanced_text_panel,
  CAST(max(CASE WHEN logtype = 'screen' AND logitem = 'crop' THEN 1 ELSE 0 END) AS INTEGER) AS ever_use_crop_panel,
  CAST(max(CASE WHEN logtype = 'screen' AND logitem = 'advanced_color_tuning' THEN 1 ELSE 0 END) AS INTEGER) AS ever_use_advanced_color_tuning_panel,
  CAST(max(CASE WHEN pe AND params['audio_name_select'] IS NOT NULL AND params['audio_name_select'] <> 'null' THEN 1 ELSE 0 END) AS INTEGER) AS ever_effect_usage_audio,
  CAST(max(CASE WHEN pe AND params['title_name_select'] IS NOT NULL AND params['title_name_select'] <> 'null' THEN 1 ELSE 0 END) AS INTEGER) AS ever_effect_usage_title,
  CAST(max(CASE WHEN pe AND params['transition_name_select'] IS NOT NULL AND params['transition_name_select'] <> 'null' THEN 1 ELSE 0 END) AS INTEGER) AS ever_effect_usage_transition,
  CAST(max(CASE WHEN pe AND params['effect_name_select'] IS NOT NULL AND params['effect_name_select'] <> 'null' THEN 1 ELSE 0 END) AS INTEGER) AS ever_effect_usage_effect,
  CAST(max(CASE WHEN pe AND params['element_name_select'] IS NOT NULL AND params['element_name_select'] <> 'null' THEN 1 ELSE 0 END) AS INTEGER) AS ever_effect_usage_element
FROM f WHERE pe OR ne OR xe OR se
GROUP BY wsid
