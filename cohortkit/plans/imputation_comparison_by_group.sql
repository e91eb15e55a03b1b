-- Mean and median imputation within gender groups, each t-tested against the seeded normal sample.
WITH p AS (
  SELECT * FROM study_participants
  WHERE uuid IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL AND system IS NOT NULL
    AND hours_in_study IS NOT NULL
    AND perceived_average_screen_time IS NOT NULL AND NOT (NOT isfinite(perceived_average_screen_time) AND NOT isinf(perceived_average_screen_time))
    AND actual_average_screen_time IS NOT NULL AND NOT (NOT isfinite(actual_average_screen_time) AND NOT isinf(actual_average_screen_time))),
normal AS (
  SELECT 3.75 + 1.25 * sqrt(-2 * ln(u1)) * cos(2 * pi() * u2) AS value
  FROM (
    SELECT (CAST(CAST('0x' || substr(md5('42:' || id || ':1'), 1, 8) AS BIGINT) AS DOUBLE) + 0.5) / 4294967296 AS u1,
           (CAST(CAST('0x' || substr(md5('42:' || id || ':2'), 1, 8) AS BIGINT) AS DOUBLE) + 0.5) / 4294967296 AS u2
    FROM range(60) r(id))),
nm AS (SELECT count(value) AS n1, avg(value) AS m1, var_samp(value) AS v1 FROM normal),
q AS (SELECT uuid, nullif(lower(trim(gender)), '') AS grp, perceived_average_screen_time AS v FROM p),
g AS (SELECT grp, avg(v) FILTER (WHERE v <> -1) AS m, median(v) FILTER (WHERE v <> -1) AS md FROM q GROUP BY grp),
x AS (
  SELECT q.grp, 'mean' AS method, g.m AS fill, CASE WHEN v = -1 THEN g.m ELSE v END AS x
  FROM q JOIN g ON q.grp IS NOT DISTINCT FROM g.grp
  UNION ALL
  SELECT q.grp, 'median', g.md, CASE WHEN v = -1 THEN g.md ELSE v END
  FROM q JOIN g ON q.grp IS NOT DISTINCT FROM g.grp),
m AS (SELECT grp, method, any_value(fill) AS fill, count(x) AS n2, avg(x) AS m2, var_samp(x) AS v2 FROM x GROUP BY grp, method),
d AS (SELECT grp, method, fill, n1, n2, m1, m2, n1 + n2 - 2 AS dof,
             ((n1 - 1) * v1 + (n2 - 1) * v2) / nullif(n1 + n2 - 2, 0) AS pooled FROM nm, m),
t AS (SELECT *, CASE WHEN dof > 0 AND pooled > 0 THEN (m1 - m2) / sqrt(pooled * (1.0 / n1 + 1.0 / n2)) END AS t FROM d)
SELECT grp AS gender_group, method, fill AS fill_value, CAST(n2 AS BIGINT) AS n2, t AS t_statistic,
       CASE WHEN t IS NULL OR dof <= 0 THEN NULL WHEN t = 0 THEN 1.0 ELSE greatest(0.0, 1 - (
      SELECT sum(exp(lgamma(dof / 2.0 + k + 0.5) - lgamma(dof / 2.0) - lgamma(k + 1.5)
                     + (k + 0.5) * ln(t * t / (dof + t * t))
                     + dof / 2.0 * ln(1 - t * t / (dof + t * t))))
      FROM range(20000) q(k))) END AS p_value
FROM t
