-- Mean and median imputation of perceived screen time within gender groups.
WITH p AS (
  SELECT * FROM study_participants
  WHERE uuid IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL AND system IS NOT NULL
    AND hours_in_study IS NOT NULL
    AND perceived_average_screen_time IS NOT NULL AND NOT (NOT isfinite(perceived_average_screen_time) AND NOT isinf(perceived_average_screen_time))
    AND actual_average_screen_time IS NOT NULL AND NOT (NOT isfinite(actual_average_screen_time) AND NOT isinf(actual_average_screen_time))),
q AS (SELECT uuid, nullif(lower(trim(gender)), '') AS grp, perceived_average_screen_time AS v FROM p),
g AS (SELECT grp, avg(v) FILTER (WHERE v <> -1) AS m, median(v) FILTER (WHERE v <> -1) AS md FROM q GROUP BY grp)
SELECT uuid, q.grp AS gender_group,
       CASE WHEN v = -1 THEN g.m ELSE v END AS imputed_mean,
       CASE WHEN v = -1 THEN g.md ELSE v END AS imputed_median
FROM q LEFT JOIN g ON q.grp IS NOT DISTINCT FROM g.grp
