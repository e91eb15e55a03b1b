-- Responses, interviews, cases and pairs per linkage stratum found on either side.
WITH i AS (SELECT DISTINCT * FROM health_interviews),
r AS (SELECT DISTINCT * FROM risk_factor_responses),
rs AS (
  SELECT SEX, _AGEG5YR, _IMPRACE, count(*) AS n
  FROM r
  WHERE SEX IS NOT NULL AND _AGEG5YR IS NOT NULL AND _IMPRACE IS NOT NULL
    AND NOT (NOT isfinite(SEX) AND NOT isinf(SEX)) AND NOT (NOT isfinite(_AGEG5YR) AND NOT isinf(_AGEG5YR)) AND NOT (NOT isfinite(_IMPRACE) AND NOT isinf(_IMPRACE))
  GROUP BY ALL),
hs AS (
  SELECT CAST(SEX AS DOUBLE) AS SEX, CAST(CASE WHEN AGE_P IS NULL THEN NULL WHEN AGE_P >= 80 THEN 13
                 WHEN AGE_P >= 25 THEN AGE_P // 5 - 3 WHEN AGE_P >= 18 THEN 1
                 WHEN AGE_P BETWEEN 7 AND 9 THEN 14 ELSE -1 END AS DOUBLE) AS _AGEG5YR,
         CAST(CASE WHEN HISPAN_I IS NULL OR MRACBPI2 IS NULL THEN NULL
                 WHEN HISPAN_I IN (1, 2, 3, 4, 5, 6, 7, 8, 12) THEN
                   CASE WHEN MRACBPI2 = 1 THEN 1 WHEN MRACBPI2 = 2 THEN 2
                        WHEN MRACBPI2 IN (6, 7, 12) THEN 3 WHEN MRACBPI2 = 3 THEN 4
                        WHEN MRACBPI2 IN (16, 17) THEN 6 ELSE 5 END
                 ELSE 5 END AS DOUBLE) AS _IMPRACE, count(*) AS n,
         count(*) FILTER (WHERE DIBEV1 = 1) AS k
  FROM i GROUP BY ALL)
SELECT coalesce(rs.SEX, hs.SEX) AS SEX, coalesce(rs._AGEG5YR, hs._AGEG5YR) AS _AGEG5YR,
       coalesce(rs._IMPRACE, hs._IMPRACE) AS _IMPRACE,
       CAST(coalesce(rs.n, 0) AS BIGINT) AS n_responses,
       CAST(coalesce(hs.n, 0) AS BIGINT) AS n_interviews,
       CAST(coalesce(hs.k, 0) AS BIGINT) AS n_cases,
       CAST(coalesce(rs.n, 0) * coalesce(hs.n, 0) AS BIGINT) AS n_pairs
FROM rs FULL OUTER JOIN hs
  ON rs.SEX = hs.SEX AND rs._AGEG5YR = hs._AGEG5YR AND rs._IMPRACE = hs._IMPRACE
WHERE coalesce(rs.SEX, hs.SEX) IS NOT NULL AND coalesce(rs._AGEG5YR, hs._AGEG5YR) IS NOT NULL
  AND coalesce(rs._IMPRACE, hs._IMPRACE) IS NOT NULL
