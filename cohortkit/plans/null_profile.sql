-- Per column of the participant and sensor tables: is any value NULL or NaN?
SELECT 'study_participants' AS table_name, 'uuid' AS column_name, count(*) FILTER (WHERE uuid IS NULL) > 0 AS has_missing FROM study_participants
UNION ALL
SELECT 'study_participants' AS table_name, 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) > 0 AS has_missing FROM study_participants
UNION ALL
SELECT 'study_participants' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) > 0 AS has_missing FROM study_participants
UNION ALL
SELECT 'study_participants' AS table_name, 'system' AS column_name, count(*) FILTER (WHERE system IS NULL) > 0 AS has_missing FROM study_participants
UNION ALL
SELECT 'study_participants' AS table_name, 'hours_in_study' AS column_name, count(*) FILTER (WHERE hours_in_study IS NULL) > 0 AS has_missing FROM study_participants
UNION ALL
SELECT 'study_participants' AS table_name, 'perceived_average_screen_time' AS column_name, count(*) FILTER (WHERE perceived_average_screen_time IS NULL OR NOT (isfinite(perceived_average_screen_time) OR isinf(perceived_average_screen_time))) > 0 AS has_missing FROM study_participants
UNION ALL
SELECT 'study_participants' AS table_name, 'actual_average_screen_time' AS column_name, count(*) FILTER (WHERE actual_average_screen_time IS NULL OR NOT (isfinite(actual_average_screen_time) OR isinf(actual_average_screen_time))) > 0 AS has_missing FROM study_participants
UNION ALL
SELECT 'sensor_readings' AS table_name, 'uuid' AS column_name, count(*) FILTER (WHERE uuid IS NULL) > 0 AS has_missing FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'eventid' AS column_name, count(*) FILTER (WHERE eventid IS NULL) > 0 AS has_missing FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'acc_magnitude_mean' AS column_name, count(*) FILTER (WHERE acc_magnitude_mean IS NULL OR NOT (isfinite(acc_magnitude_mean) OR isinf(acc_magnitude_mean))) > 0 AS has_missing FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'acc_magnitude_std' AS column_name, count(*) FILTER (WHERE acc_magnitude_std IS NULL OR NOT (isfinite(acc_magnitude_std) OR isinf(acc_magnitude_std))) > 0 AS has_missing FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'gyro_magnitude_mean' AS column_name, count(*) FILTER (WHERE gyro_magnitude_mean IS NULL OR NOT (isfinite(gyro_magnitude_mean) OR isinf(gyro_magnitude_mean))) > 0 AS has_missing FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'audio_mfcc0_mean' AS column_name, count(*) FILTER (WHERE audio_mfcc0_mean IS NULL OR NOT (isfinite(audio_mfcc0_mean) OR isinf(audio_mfcc0_mean))) > 0 AS has_missing FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'latitude' AS column_name, count(*) FILTER (WHERE latitude IS NULL OR NOT (isfinite(latitude) OR isinf(latitude))) > 0 AS has_missing FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'longitude' AS column_name, count(*) FILTER (WHERE longitude IS NULL OR NOT (isfinite(longitude) OR isinf(longitude))) > 0 AS has_missing FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'battery_level' AS column_name, count(*) FILTER (WHERE battery_level IS NULL OR NOT (isfinite(battery_level) OR isinf(battery_level))) > 0 AS has_missing FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'screen_brightness' AS column_name, count(*) FILTER (WHERE screen_brightness IS NULL OR NOT (isfinite(screen_brightness) OR isinf(screen_brightness))) > 0 AS has_missing FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'is_active' AS column_name, count(*) FILTER (WHERE is_active IS NULL OR NOT (isfinite(is_active) OR isinf(is_active))) > 0 AS has_missing FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'is_plugged_ac' AS column_name, count(*) FILTER (WHERE is_plugged_ac IS NULL OR NOT (isfinite(is_plugged_ac) OR isinf(is_plugged_ac))) > 0 AS has_missing FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL) > 0 AS has_missing FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) > 0 AS has_missing FROM sensor_readings
