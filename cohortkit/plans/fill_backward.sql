-- Latitude carried backward over gaps.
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
p AS (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY eventid) AS pos FROM r),
o AS (
  SELECT *,
         last_value(latitude IGNORE NULLS) OVER (PARTITION BY uuid ORDER BY eventid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff,
         first_value(latitude IGNORE NULLS) OVER (PARTITION BY uuid ORDER BY eventid ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS bf,
         last_value(CASE WHEN latitude IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY uuid ORDER BY eventid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p0,
         first_value(CASE WHEN latitude IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY uuid ORDER BY eventid ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS p1
  FROM p),
f AS (
  SELECT uuid, eventid, latitude, ff AS filled_forward, bf AS filled_backward,
         coalesce(ff, bf) AS filled_forward_backward,
         CASE WHEN latitude IS NOT NULL THEN latitude WHEN ff IS NULL THEN NULL WHEN bf IS NULL THEN ff
              ELSE ff + (bf - ff) * (pos - p0) / (p1 - p0) END AS interpolated
  FROM o)
SELECT uuid, eventid, filled_backward AS value FROM f
