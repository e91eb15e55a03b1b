-- Prevalence breakdowns when responses link to every interview of the same sex.
WITH i AS (SELECT DISTINCT * FROM health_interviews),
r AS (SELECT DISTINCT * FROM risk_factor_responses),
pairs AS (
  SELECT CASE WHEN (NOT isfinite(r._IMPRACE) AND NOT isinf(r._IMPRACE)) THEN NULL ELSE r._IMPRACE END AS _IMPRACE,
         r.SEX,
         CASE WHEN (NOT isfinite(r._AGEG5YR) AND NOT isinf(r._AGEG5YR)) THEN NULL ELSE r._AGEG5YR END AS _AGEG5YR,
         CASE WHEN i.DIBEV1 = 1 THEN 1 ELSE 0 END AS is_case
  FROM r JOIN i ON r.SEX = CAST(i.SEX AS DOUBLE))
SELECT '_IMPRACE' AS breakdown, _IMPRACE AS level, CAST(count(*) AS BIGINT) AS n_pairs, avg(is_case) AS prevalence FROM pairs GROUP BY _IMPRACE
UNION ALL
SELECT 'SEX', SEX, CAST(count(*) AS BIGINT), avg(is_case) FROM pairs GROUP BY SEX
UNION ALL
SELECT '_AGEG5YR', _AGEG5YR, CAST(count(*) AS BIGINT), avg(is_case) FROM pairs GROUP BY _AGEG5YR
