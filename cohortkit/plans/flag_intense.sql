-- Mean-imputed screen time (sentinel-summed fill mean) and whether it exceeds mean + 1 sd.
WITH p AS (
  SELECT * FROM study_participants
  WHERE uuid IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL AND system IS NOT NULL
    AND hours_in_study IS NOT NULL
    AND perceived_average_screen_time IS NOT NULL AND NOT (NOT isfinite(perceived_average_screen_time) AND NOT isinf(perceived_average_screen_time))
    AND actual_average_screen_time IS NOT NULL AND NOT (NOT isfinite(actual_average_screen_time) AND NOT isinf(actual_average_screen_time))),
s AS (
  SELECT count(*) AS n_rows,
         count(*) FILTER (WHERE perceived_average_screen_time = -1) AS n_sentinel,
         count(*) FILTER (WHERE perceived_average_screen_time <> -1) AS n_observed,
         sum(perceived_average_screen_time)
           / nullif(count(*) FILTER (WHERE perceived_average_screen_time <> -1), 0) AS f,
         avg(perceived_average_screen_time) FILTER (WHERE perceived_average_screen_time <> -1) AS g,
         median(perceived_average_screen_time) FILTER (WHERE perceived_average_screen_time <> -1) AS med,
         min(perceived_average_screen_time) AS lo, max(perceived_average_screen_time) AS hi,
         min(perceived_average_screen_time) FILTER (WHERE perceived_average_screen_time <> -1) AS olo,
         max(perceived_average_screen_time) FILTER (WHERE perceived_average_screen_time <> -1) AS ohi
  FROM p),
x AS (SELECT uuid, CASE WHEN perceived_average_screen_time = -1 THEN f ELSE perceived_average_screen_time END AS x FROM p, s),
sd AS (SELECT stddev_samp(x) AS sd FROM x)
SELECT uuid, x AS imputed, x > f + sd AS intense FROM x, s, sd
