-- One profile row per participant: attributes and reading statistics.
WITH raw AS (
  SELECT upper(uuid) AS uuid, eventid,
         CASE WHEN isfinite(acc_magnitude_mean) OR isinf(acc_magnitude_mean) THEN acc_magnitude_mean END AS acc_magnitude_mean,
         CASE WHEN isfinite(acc_magnitude_std) OR isinf(acc_magnitude_std) THEN acc_magnitude_std END AS acc_magnitude_std,
         CASE WHEN isfinite(gyro_magnitude_mean) OR isinf(gyro_magnitude_mean) THEN gyro_magnitude_mean END AS gyro_magnitude_mean,
         CASE WHEN isfinite(audio_mfcc0_mean) OR isinf(audio_mfcc0_mean) THEN audio_mfcc0_mean END AS audio_mfcc0_mean,
         CASE WHEN isfinite(latitude) OR isinf(latitude) THEN latitude END AS latitude,
         CASE WHEN isfinite(longitude) OR isinf(longitude) THEN longitude END AS longitude,
         CASE WHEN isfinite(battery_level) OR isinf(battery_level) THEN battery_level END AS battery_level,
         CASE WHEN isfinite(screen_brightness) OR isinf(screen_brightness) THEN screen_brightness END AS screen_brightness,
         CASE WHEN isfinite(is_active) OR isinf(is_active) THEN is_active END AS is_active,
         CASE WHEN isfinite(is_plugged_ac) OR isinf(is_plugged_ac) THEN is_plugged_ac END AS is_plugged_ac,
         source_file, ingested_at,
         row_number() OVER (PARTITION BY upper(uuid), eventid ORDER BY ingested_at DESC) AS version
  FROM sensor_readings),
r AS (SELECT * EXCLUDE (version) FROM raw WHERE version = 1),
s AS (SELECT uuid, count(*) AS n, min(eventid) AS first_eventid, max(eventid) AS last_eventid,
             count(*) FILTER (WHERE latitude IS NULL) AS no_fix, avg(battery_level) AS mean_battery,
             avg(is_active) AS active_share
      FROM r GROUP BY uuid)
SELECT p.uuid, nullif(lower(trim(p.gender)), '') AS gender_group, nullif(lower(trim(p.system)), '') AS system_group,
       CAST(coalesce(s.n, 0) AS BIGINT) AS n_readings, s.first_eventid, s.last_eventid,
       s.no_fix / s.n AS share_missing_location, s.mean_battery, s.active_share
FROM study_participants p LEFT JOIN s ON s.uuid = upper(trim(p.uuid))
