-- Pooled t-test of measured screen time, female against male.
WITH q AS (
  SELECT nullif(lower(trim(gender)), '') AS g, actual_average_screen_time AS a
  FROM study_participants
  WHERE actual_average_screen_time IS NOT NULL AND NOT (NOT isfinite(actual_average_screen_time) AND NOT isinf(actual_average_screen_time))
    AND actual_average_screen_time <> -1),
m AS (
  SELECT count(a) FILTER (WHERE g = 'female') AS n1, avg(a) FILTER (WHERE g = 'female') AS m1,
         var_samp(a) FILTER (WHERE g = 'female') AS v1,
         count(a) FILTER (WHERE g = 'male') AS n2, avg(a) FILTER (WHERE g = 'male') AS m2,
         var_samp(a) FILTER (WHERE g = 'male') AS v2
  FROM q),
d AS (SELECT *, n1 + n2 - 2 AS dof, ((n1 - 1) * v1 + (n2 - 1) * v2) / nullif(n1 + n2 - 2, 0) AS pooled FROM m),
t AS (SELECT *, CASE WHEN dof > 0 AND pooled > 0 THEN (m1 - m2) / sqrt(pooled * (1.0 / n1 + 1.0 / n2)) END AS t FROM d)
SELECT CAST(n1 AS BIGINT) AS n1, CAST(n2 AS BIGINT) AS n2, m1 AS mean1, m2 AS mean2, CAST(dof AS BIGINT) AS dof,
       t AS t_statistic, CASE WHEN t IS NULL OR dof <= 0 THEN NULL WHEN t = 0 THEN 1.0 ELSE greatest(0.0, 1 - (
      SELECT sum(exp(lgamma(dof / 2.0 + k + 0.5) - lgamma(dof / 2.0) - lgamma(k + 1.5)
                     + (k + 0.5) * ln(t * t / (dof + t * t))
                     + dof / 2.0 * ln(1 - t * t / (dof + t * t))))
      FROM range(20000) q(k))) END AS p_value
FROM t
