-- One row per distinct interview record.
SELECT DISTINCT * FROM health_interviews
