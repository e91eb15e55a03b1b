-- Pearson chi-square with Yates correction of non-response by intense use.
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
w AS (SELECT perceived_average_screen_time = -1 AS missing, CASE WHEN perceived_average_screen_time = -1 THEN g ELSE perceived_average_screen_time END AS w FROM p, s),
sd AS (SELECT stddev_samp(w) AS sd FROM w),
f AS (SELECT missing, w > g + sd AS intense FROM w, s, sd),
grid AS (SELECT m, i FROM (VALUES (false), (true)) a(m), (VALUES (false), (true)) b(i)),
cells AS (
  SELECT grid.m, grid.i, count(f.missing) AS o
  FROM grid LEFT JOIN f ON f.missing = grid.m AND f.intense = grid.i
  GROUP BY grid.m, grid.i),
e AS (
  SELECT m, i, o,
         sum(o) OVER (PARTITION BY m) AS rt, sum(o) OVER (PARTITION BY i) AS ct, sum(o) OVER () AS gt
  FROM cells),
c AS (
  SELECT sum(power(abs(o - rt * ct / gt) - least(0.5, abs(o - rt * ct / gt)), 2) / (rt * ct / gt)) AS chi2_raw,
         min(least(rt, ct)) AS min_total
  FROM e),
t AS (SELECT CASE WHEN min_total > 0 THEN chi2_raw END AS chi2 FROM c)
SELECT chi2, CASE WHEN chi2 IS NULL OR 1 <= 0 THEN NULL WHEN chi2 = 0 THEN 1.0 ELSE greatest(0.0, 1 - (
      SELECT sum(exp((1 / 2.0 + k) * ln(chi2 / 2.0) - chi2 / 2.0 - lgamma(1 / 2.0 + k + 1)))
      FROM range(5000) q(k))) END AS p_value, CAST(1 AS BIGINT) AS dof FROM t
