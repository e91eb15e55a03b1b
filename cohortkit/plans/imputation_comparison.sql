-- Mean, median and random-draw imputation, each t-tested against the seeded normal sample.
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
normal AS (
  SELECT 3.75 + 1.25 * sqrt(-2 * ln(u1)) * cos(2 * pi() * u2) AS value
  FROM (
    SELECT (CAST(CAST('0x' || substr(md5('42:' || id || ':1'), 1, 8) AS BIGINT) AS DOUBLE) + 0.5) / 4294967296 AS u1,
           (CAST(CAST('0x' || substr(md5('42:' || id || ':2'), 1, 8) AS BIGINT) AS DOUBLE) + 0.5) / 4294967296 AS u2
    FROM range(60) r(id))),
nm AS (SELECT count(value) AS n1, avg(value) AS m1, var_samp(value) AS v1 FROM normal),
fills AS (
  SELECT 'mean' AS method, f AS fill FROM s
  UNION ALL SELECT 'median', med FROM s
  UNION ALL SELECT 'random', lo + (hi - lo) * 0.5 FROM s),
x AS (SELECT method, fill, CASE WHEN perceived_average_screen_time = -1 THEN fill ELSE perceived_average_screen_time END AS x FROM fills, p),
m AS (SELECT method, any_value(fill) AS fill, count(x) AS n2, avg(x) AS m2, var_samp(x) AS v2 FROM x GROUP BY method),
d AS (SELECT method, fill, n1, n2, m1, m2, n1 + n2 - 2 AS dof,
             ((n1 - 1) * v1 + (n2 - 1) * v2) / nullif(n1 + n2 - 2, 0) AS pooled FROM nm, m),
t AS (SELECT *, CASE WHEN dof > 0 AND pooled > 0 THEN (m1 - m2) / sqrt(pooled * (1.0 / n1 + 1.0 / n2)) END AS t FROM d)
SELECT method, fill AS fill_value, CAST(n2 AS BIGINT) AS n2, t AS t_statistic, CASE WHEN t IS NULL OR dof <= 0 THEN NULL WHEN t = 0 THEN 1.0 ELSE greatest(0.0, 1 - (
      SELECT sum(exp(lgamma(dof / 2.0 + k + 0.5) - lgamma(dof / 2.0) - lgamma(k + 1.5)
                     + (k + 0.5) * ln(t * t / (dof + t * t))
                     + dof / 2.0 * ln(1 - t * t / (dof + t * t))))
      FROM range(20000) q(k))) END AS p_value
FROM t
