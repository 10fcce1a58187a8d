-- One wide behaviour row per account with a login up to the latest log day.
WITH p AS (SELECT max(day) AS d FROM client_log),
act AS (
  SELECT wsid, min(day) AS first_active, max(day) AS last_active FROM client_log
  WHERE logtype = 'base' AND logitem = 'login_status' AND wsid IS NOT NULL
    AND day <= (SELECT d FROM p) GROUP BY wsid),
r AS (SELECT * FROM client_log WHERE day = (SELECT d FROM p) AND wsid IS NOT NULL),
lab AS (
  SELECT wsid,
    count(*) FILTER (WHERE logtype = 'export' AND logitem = 'export_success') AS export_count,
    max(CASE WHEN logtype = 'export' AND logitem = 'export_format' AND params['export_type'] IN ('VidHub', 'ClipNest') THEN 1 ELSE 0 END) AS ever_export_video_site,
    max(CASE WHEN logtype = 'screen' AND logitem = 'video_property' THEN 1 ELSE 0 END) AS v1,
    max(CASE WHEN logtype = 'screen' AND logitem = 'audio_property' THEN 1 ELSE 0 END) AS v2,
    max(CASE WHEN logtype = 'screen' AND logitem = 'image_property' THEN 1 ELSE 0 END) AS v3,
    max(CASE WHEN logtype = 'screen' AND logitem = 'effect_property' THEN 1 ELSE 0 END) AS v4,
    max(CASE WHEN logtype = 'screen' AND logitem = 'transition_property' THEN 1 ELSE 0 END) AS v5,
    max(CASE WHEN logtype = 'screen' AND logitem = 'text_property' THEN 1 ELSE 0 END) AS v6,
    max(CASE WHEN logtype = 'screen' AND logitem = 'advanced_text_edit' THEN 1 ELSE 0 END) AS v7,
    max(CASE WHEN logtype = 'screen' AND logitem = 'crop' THEN 1 ELSE 0 END) AS v8,
    max(CASE WHEN logtype = 'screen' AND logitem = 'advanced_color_tuning' THEN 1 ELSE 0 END) AS v9,
    max(CASE WHEN logtype = 'export' AND logitem = 'effect_usage' AND params['audio_name_select'] IS NOT NULL AND params['audio_name_select'] <> 'null' THEN 1 ELSE 0 END) AS e1,
    max(CASE WHEN logtype = 'export' AND logitem = 'effect_usage' AND params['title_name_select'] IS NOT NULL AND params['title_name_select'] <> 'null' THEN 1 ELSE 0 END) AS e2,
    max(CASE WHEN logtype = 'export' AND logitem = 'effect_usage' AND params['transition_name_select'] IS NOT NULL AND params['transition_name_select'] <> 'null' THEN 1 ELSE 0 END) AS e3,
    max(CASE WHEN logtype = 'export' AND logitem = 'effect_usage' AND params['effect_name_select'] IS NOT NULL AND params['effect_name_select'] <> 'null' THEN 1 ELSE 0 END) AS e4,
    max(CASE WHEN logtype = 'export' AND logitem = 'effect_usage' AND params['element_name_select'] IS NOT NULL AND params['element_name_select'] <> 'null' THEN 1 ELSE 0 END) AS e5
  FROM r GROUP BY wsid),
um AS (
  SELECT wsid, last_1m_duration, last_1m_use_counts,
         row_number() OVER (PARTITION BY wsid ORDER BY last_1m_duration DESC NULLS LAST,
                            last_1m_use_counts DESC NULLS LAST, platform) AS rn
  FROM usage_stats
  WHERE day = CAST(date_trunc('month', (SELECT d FROM p)) - INTERVAL 1 MONTH AS DATE)),
uq AS (
  SELECT wsid, max(last_3m_use_counts) AS last_3m_use_counts FROM usage_stats
  WHERE day = CAST(date_trunc('month', (SELECT d FROM p)) - INTERVAL 1 MONTH AS DATE)
  GROUP BY wsid)
SELECT act.wsid, CAST(coalesce(lab.export_count, 0) AS BIGINT) AS export_count,
  act.first_active, act.last_active,
  CAST(coalesce(um.last_1m_duration, 0) AS BIGINT) AS last_1m_duration,
  CAST(coalesce(um.last_1m_use_counts, 0) AS BIGINT) AS last_1m_use_counts,
  CAST(coalesce(uq.last_3m_use_counts, 0) AS BIGINT) AS last_3m_use_counts,
  CASE WHEN coalesce(lab.export_count, 0) > 0 THEN 1 ELSE 0 END AS ever_rundown,
  CASE WHEN act.last_active < (SELECT d FROM p) THEN 1 ELSE 0 END AS last_1m_ever_use,
  CAST(coalesce(lab.ever_export_video_site, 0) AS INTEGER),
  CAST(coalesce(v1, 0) AS INTEGER), CAST(coalesce(v2, 0) AS INTEGER), CAST(coalesce(v3, 0) AS INTEGER),
  CAST(coalesce(v4, 0) AS INTEGER), CAST(coalesce(v5, 0) AS INTEGER), CAST(coalesce(v6, 0) AS INTEGER),
  CAST(coalesce(v7, 0) AS INTEGER), CAST(coalesce(v8, 0) AS INTEGER), CAST(coalesce(v9, 0) AS INTEGER),
  CAST(coalesce(e1, 0) AS INTEGER), CAST(coalesce(e2, 0) AS INTEGER), CAST(coalesce(e3, 0) AS INTEGER),
  CAST(coalesce(e4, 0) AS INTEGER), CAST(coalesce(e5, 0) AS INTEGER)
FROM act
LEFT JOIN lab ON lab.wsid = act.wsid
LEFT JOIN um ON um.wsid = act.wsid AND um.rn = 1
LEFT JOIN uq ON uq.wsid = act.wsid
