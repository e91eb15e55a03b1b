-- Ten equal-width battery bins per subject over its own range.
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
x AS (SELECT uuid, battery_level AS x FROM r WHERE battery_level IS NOT NULL),
r0 AS (SELECT uuid, min(x) AS lo0, max(x) AS hi0 FROM x GROUP BY uuid),
w AS (
  SELECT uuid, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         (CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END - CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END) / 10 AS w
  FROM r0),
c AS (SELECT x.uuid, least(10, CAST(floor((x - lo) / w) AS BIGINT) + 1) AS bin, count(*) AS n
      FROM x JOIN w USING (uuid) GROUP BY ALL)
SELECT w.uuid, CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * w AS bin_low, lo + b.bin * w AS bin_high,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM w CROSS JOIN range(1, 11) b(bin) LEFT JOIN c ON c.uuid = w.uuid AND c.bin = b.bin
