-- Per subject and UTC day with a dropout reading: dropout and all readings.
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
d AS (SELECT uuid, DATE '1970-01-01' + CAST(floor(eventid / 86400) AS INTEGER) AS day, count(*) FILTER (WHERE latitude IS NULL AND battery_level < 0.2) AS n_dropout, count(*) AS n_readings
      FROM r GROUP BY ALL)
SELECT uuid, day, CAST(n_dropout AS BIGINT) AS n_dropout, CAST(n_readings AS BIGINT) AS n_readings,
       n_dropout / n_readings AS share
FROM d WHERE n_dropout > 0
