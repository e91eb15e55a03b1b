-- Missing perceived screen time imputed from a least-squares line on measured screen time.
WITH p AS (
  SELECT * FROM study_participants
  WHERE uuid IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL AND system IS NOT NULL
    AND hours_in_study IS NOT NULL
    AND perceived_average_screen_time IS NOT NULL AND NOT (NOT isfinite(perceived_average_screen_time) AND NOT isinf(perceived_average_screen_time))
    AND actual_average_screen_time IS NOT NULL AND NOT (NOT isfinite(actual_average_screen_time) AND NOT isinf(actual_average_screen_time))),
fit AS (
  SELECT regr_slope(perceived_average_screen_time, actual_average_screen_time) FILTER (WHERE perceived_average_screen_time <> -1 AND actual_average_screen_time <> -1) AS b1,
         regr_intercept(perceived_average_screen_time, actual_average_screen_time) FILTER (WHERE perceived_average_screen_time <> -1 AND actual_average_screen_time <> -1) AS b0,
         avg(perceived_average_screen_time) FILTER (WHERE perceived_average_screen_time <> -1) AS g
  FROM p)
SELECT uuid,
       CASE WHEN perceived_average_screen_time <> -1 THEN perceived_average_screen_time
            WHEN actual_average_screen_time <> -1 AND b1 IS NOT NULL THEN b0 + b1 * actual_average_screen_time
            ELSE g END AS imputed,
       b0, b1
FROM p, fit
