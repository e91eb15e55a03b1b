-- Chi-square (Yates) of non-response against intense measured screen time.
WITH p AS (
  SELECT * FROM study_participants
  WHERE uuid IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL AND system IS NOT NULL
    AND hours_in_study IS NOT NULL
    AND perceived_average_screen_time IS NOT NULL AND NOT (NOT isfinite(perceived_average_screen_time) AND NOT isinf(perceived_average_screen_time))
    AND actual_average_screen_time IS NOT NULL AND NOT (NOT isfinite(actual_average_screen_time) AND NOT isinf(actual_average_screen_time))),
a AS (
  SELECT avg(actual_average_screen_time) AS ma, stddev_samp(actual_average_screen_time) AS sa
  FROM p WHERE actual_average_screen_time <> -1),
f AS (
  SELECT perceived_average_screen_time = -1 AS m,
         coalesce(actual_average_screen_time <> -1 AND actual_average_screen_time > ma + sa, false) AS i
  FROM p, a),
grid AS (SELECT m, i FROM (VALUES (false), (true)) x(m), (VALUES (false), (true)) y(i)),
cells AS (SELECT grid.m, grid.i, count(f.m) AS o FROM grid LEFT JOIN f ON f.m = grid.m AND f.i = grid.i GROUP BY ALL),
e AS (
  SELECT m, i, o,
         sum(o) OVER (PARTITION BY m) AS rt, sum(o) OVER (PARTITION BY i) AS ct, sum(o) OVER () AS gt
  FROM cells),
c AS (
  SELECT max(gt) AS n,
         sum(power(abs(o - rt * ct / gt) - least(0.5, abs(o - rt * ct / gt)), 2) / (rt * ct / gt)) AS chi2_raw,
         min(least(rt, ct)) AS min_total
  FROM e WHERE gt > 0),
t AS (SELECT n, CASE WHEN min_total > 0 THEN chi2_raw END AS chi2 FROM c)
SELECT CAST(coalesce(n, 0) AS BIGINT) AS n_rows, chi2, CASE WHEN chi2 IS NULL OR 1 <= 0 THEN NULL WHEN chi2 = 0 THEN 1.0 ELSE greatest(0.0, 1 - (
      SELECT sum(exp((1 / 2.0 + k) * ln(chi2 / 2.0) - chi2 / 2.0 - lgamma(1 / 2.0 + k + 1)))
      FROM range(5000) q(k))) END AS p_value, CAST(1 AS BIGINT) AS dof FROM t
