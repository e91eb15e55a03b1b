-- Chi-square of non-response on perceived screen time across phone systems.
WITH q AS (
  SELECT nullif(lower(trim(system)), '') AS g, perceived_average_screen_time = -1 AS m
  FROM study_participants
  WHERE perceived_average_screen_time IS NOT NULL AND NOT (NOT isfinite(perceived_average_screen_time) AND NOT isinf(perceived_average_screen_time)) AND nullif(lower(trim(system)), '') IS NOT NULL),
grid AS (SELECT g, m FROM (SELECT DISTINCT g FROM q), (VALUES (false), (true)) y(m)),
cells AS (SELECT grid.g, grid.m, count(q.m) AS o FROM grid LEFT JOIN q ON q.g = grid.g AND q.m = grid.m GROUP BY ALL),
e AS (
  SELECT g, m, o, sum(o) OVER (PARTITION BY g) AS rt, sum(o) OVER (PARTITION BY m) AS ct, sum(o) OVER () AS gt
  FROM cells),
k AS (SELECT count(DISTINCT g) AS ng FROM q),
c AS (
  SELECT sum(CASE WHEN (k.ng - 1) = 1 THEN power(abs(o - rt * ct / gt) - least(0.5, abs(o - rt * ct / gt)), 2)
                  ELSE power(o - rt * ct / gt, 2) END / (rt * ct / gt)) AS chi2_raw,
         min(least(rt, ct)) AS min_total
  FROM e, k),
t AS (SELECT CAST(k.ng - 1 AS BIGINT) AS dof, CASE WHEN k.ng > 1 AND min_total > 0 THEN chi2_raw END AS chi2 FROM c, k)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM q) AS n_rows, (SELECT CAST(ng AS BIGINT) FROM k) AS n_groups,
       chi2, CASE WHEN chi2 IS NULL OR dof <= 0 THEN NULL WHEN chi2 = 0 THEN 1.0 ELSE greatest(0.0, 1 - (
      SELECT sum(exp((dof / 2.0 + k) * ln(chi2 / 2.0) - chi2 / 2.0 - lgamma(dof / 2.0 + k + 1)))
      FROM range(5000) q(k))) END AS p_value, CAST(greatest(dof, 0) AS BIGINT) AS dof
FROM t
