-- Per column of the participant and sensor tables: type, rows, present values and share.
WITH c AS (
SELECT 'study_participants' AS table_name, 'uuid' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (uuid IS NULL)) AS BIGINT) AS n_present FROM study_participants
UNION ALL
SELECT 'study_participants' AS table_name, 'age' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (age IS NULL)) AS BIGINT) AS n_present FROM study_participants
UNION ALL
SELECT 'study_participants' AS table_name, 'gender' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (gender IS NULL)) AS BIGINT) AS n_present FROM study_participants
UNION ALL
SELECT 'study_participants' AS table_name, 'system' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (system IS NULL)) AS BIGINT) AS n_present FROM study_participants
UNION ALL
SELECT 'study_participants' AS table_name, 'hours_in_study' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (hours_in_study IS NULL)) AS BIGINT) AS n_present FROM study_participants
UNION ALL
SELECT 'study_participants' AS table_name, 'perceived_average_screen_time' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (perceived_average_screen_time IS NULL OR NOT (isfinite(perceived_average_screen_time) OR isinf(perceived_average_screen_time)))) AS BIGINT) AS n_present FROM study_participants
UNION ALL
SELECT 'study_participants' AS table_name, 'actual_average_screen_time' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (actual_average_screen_time IS NULL OR NOT (isfinite(actual_average_screen_time) OR isinf(actual_average_screen_time)))) AS BIGINT) AS n_present FROM study_participants
UNION ALL
SELECT 'sensor_readings' AS table_name, 'uuid' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (uuid IS NULL)) AS BIGINT) AS n_present FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'eventid' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (eventid IS NULL)) AS BIGINT) AS n_present FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'acc_magnitude_mean' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (acc_magnitude_mean IS NULL OR NOT (isfinite(acc_magnitude_mean) OR isinf(acc_magnitude_mean)))) AS BIGINT) AS n_present FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'acc_magnitude_std' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (acc_magnitude_std IS NULL OR NOT (isfinite(acc_magnitude_std) OR isinf(acc_magnitude_std)))) AS BIGINT) AS n_present FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'gyro_magnitude_mean' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (gyro_magnitude_mean IS NULL OR NOT (isfinite(gyro_magnitude_mean) OR isinf(gyro_magnitude_mean)))) AS BIGINT) AS n_present FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'audio_mfcc0_mean' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (audio_mfcc0_mean IS NULL OR NOT (isfinite(audio_mfcc0_mean) OR isinf(audio_mfcc0_mean)))) AS BIGINT) AS n_present FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'latitude' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (latitude IS NULL OR NOT (isfinite(latitude) OR isinf(latitude)))) AS BIGINT) AS n_present FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'longitude' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (longitude IS NULL OR NOT (isfinite(longitude) OR isinf(longitude)))) AS BIGINT) AS n_present FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'battery_level' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (battery_level IS NULL OR NOT (isfinite(battery_level) OR isinf(battery_level)))) AS BIGINT) AS n_present FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'screen_brightness' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (screen_brightness IS NULL OR NOT (isfinite(screen_brightness) OR isinf(screen_brightness)))) AS BIGINT) AS n_present FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'is_active' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (is_active IS NULL OR NOT (isfinite(is_active) OR isinf(is_active)))) AS BIGINT) AS n_present FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'is_plugged_ac' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (is_plugged_ac IS NULL OR NOT (isfinite(is_plugged_ac) OR isinf(is_plugged_ac)))) AS BIGINT) AS n_present FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'source_file' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (source_file IS NULL)) AS BIGINT) AS n_present FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'ingested_at' AS column_name, 'timestamp' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE NOT (ingested_at IS NULL)) AS BIGINT) AS n_present FROM sensor_readings)
SELECT table_name, column_name, data_type, n_rows, n_present, n_present / n_rows AS share_present FROM c
