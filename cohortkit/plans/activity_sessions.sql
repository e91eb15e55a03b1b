-- Sessions split at gaps over 600 seconds, with size and app-activity share.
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
l AS (SELECT *, lag(eventid) OVER (PARTITION BY uuid ORDER BY eventid) AS prev FROM r),
s AS (SELECT *, max(CASE WHEN prev IS NULL OR eventid - prev > 600 THEN eventid END) OVER (PARTITION BY uuid ORDER BY eventid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start FROM l)
SELECT uuid, session_start, max(eventid) AS session_end, CAST(count(*) AS BIGINT) AS n_readings,
       avg(is_active) AS active_share
FROM s GROUP BY uuid, session_start
