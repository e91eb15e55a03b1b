-- Per subject and sensor feature: readings, missing values and share.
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
r AS (SELECT * EXCLUDE (version) FROM raw WHERE version = 1)
SELECT uuid, 'acc_magnitude_mean' AS column_name, CAST(count(*) AS BIGINT) AS n_readings, CAST(count(*) FILTER (WHERE acc_magnitude_mean IS NULL) AS BIGINT) AS n_missing, count(*) FILTER (WHERE acc_magnitude_mean IS NULL) / count(*) AS share_missing FROM r GROUP BY uuid
UNION ALL
SELECT uuid, 'acc_magnitude_std' AS column_name, CAST(count(*) AS BIGINT) AS n_readings, CAST(count(*) FILTER (WHERE acc_magnitude_std IS NULL) AS BIGINT) AS n_missing, count(*) FILTER (WHERE acc_magnitude_std IS NULL) / count(*) AS share_missing FROM r GROUP BY uuid
UNION ALL
SELECT uuid, 'gyro_magnitude_mean' AS column_name, CAST(count(*) AS BIGINT) AS n_readings, CAST(count(*) FILTER (WHERE gyro_magnitude_mean IS NULL) AS BIGINT) AS n_missing, count(*) FILTER (WHERE gyro_magnitude_mean IS NULL) / count(*) AS share_missing FROM r GROUP BY uuid
UNION ALL
SELECT uuid, 'audio_mfcc0_mean' AS column_name, CAST(count(*) AS BIGINT) AS n_readings, CAST(count(*) FILTER (WHERE audio_mfcc0_mean IS NULL) AS BIGINT) AS n_missing, count(*) FILTER (WHERE audio_mfcc0_mean IS NULL) / count(*) AS share_missing FROM r GROUP BY uuid
UNION ALL
SELECT uuid, 'latitude' AS column_name, CAST(count(*) AS BIGINT) AS n_readings, CAST(count(*) FILTER (WHERE latitude IS NULL) AS BIGINT) AS n_missing, count(*) FILTER (WHERE latitude IS NULL) / count(*) AS share_missing FROM r GROUP BY uuid
UNION ALL
SELECT uuid, 'longitude' AS column_name, CAST(count(*) AS BIGINT) AS n_readings, CAST(count(*) FILTER (WHERE longitude IS NULL) AS BIGINT) AS n_missing, count(*) FILTER (WHERE longitude IS NULL) / count(*) AS share_missing FROM r GROUP BY uuid
UNION ALL
SELECT uuid, 'battery_level' AS column_name, CAST(count(*) AS BIGINT) AS n_readings, CAST(count(*) FILTER (WHERE battery_level IS NULL) AS BIGINT) AS n_missing, count(*) FILTER (WHERE battery_level IS NULL) / count(*) AS share_missing FROM r GROUP BY uuid
UNION ALL
SELECT uuid, 'screen_brightness' AS column_name, CAST(count(*) AS BIGINT) AS n_readings, CAST(count(*) FILTER (WHERE screen_brightness IS NULL) AS BIGINT) AS n_missing, count(*) FILTER (WHERE screen_brightness IS NULL) / count(*) AS share_missing FROM r GROUP BY uuid
UNION ALL
SELECT uuid, 'is_active' AS column_name, CAST(count(*) AS BIGINT) AS n_readings, CAST(count(*) FILTER (WHERE is_active IS NULL) AS BIGINT) AS n_missing, count(*) FILTER (WHERE is_active IS NULL) / count(*) AS share_missing FROM r GROUP BY uuid
UNION ALL
SELECT uuid, 'is_plugged_ac' AS column_name, CAST(count(*) AS BIGINT) AS n_readings, CAST(count(*) FILTER (WHERE is_plugged_ac IS NULL) AS BIGINT) AS n_missing, count(*) FILTER (WHERE is_plugged_ac IS NULL) / count(*) AS share_missing FROM r GROUP BY uuid
