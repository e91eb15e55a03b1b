-- Rows per combination of missing sensor features.
SELECT list_sort(list_filter([CASE WHEN acc_magnitude_mean IS NULL OR NOT (isfinite(acc_magnitude_mean) OR isinf(acc_magnitude_mean)) THEN 'acc_magnitude_mean' END, CASE WHEN acc_magnitude_std IS NULL OR NOT (isfinite(acc_magnitude_std) OR isinf(acc_magnitude_std)) THEN 'acc_magnitude_std' END, CASE WHEN audio_mfcc0_mean IS NULL OR NOT (isfinite(audio_mfcc0_mean) OR isinf(audio_mfcc0_mean)) THEN 'audio_mfcc0_mean' END, CASE WHEN battery_level IS NULL OR NOT (isfinite(battery_level) OR isinf(battery_level)) THEN 'battery_level' END, CASE WHEN gyro_magnitude_mean IS NULL OR NOT (isfinite(gyro_magnitude_mean) OR isinf(gyro_magnitude_mean)) THEN 'gyro_magnitude_mean' END, CASE WHEN is_active IS NULL OR NOT (isfinite(is_active) OR isinf(is_active)) THEN 'is_active' END, CASE WHEN is_plugged_ac IS NULL OR NOT (isfinite(is_plugged_ac) OR isinf(is_plugged_ac)) THEN 'is_plugged_ac' END, CASE WHEN latitude IS NULL OR NOT (isfinite(latitude) OR isinf(latitude)) THEN 'latitude' END, CASE WHEN longitude IS NULL OR NOT (isfinite(longitude) OR isinf(longitude)) THEN 'longitude' END, CASE WHEN screen_brightness IS NULL OR NOT (isfinite(screen_brightness) OR isinf(screen_brightness)) THEN 'screen_brightness' END], lambda x: x IS NOT NULL)) AS missing_columns, CAST(count(*) AS BIGINT) AS n_rows
FROM sensor_readings GROUP BY 1
