-- Distinct delivered records per survey and first failed check (NULL when valid).
WITH i AS (SELECT DISTINCT * FROM health_interviews),
r AS (SELECT DISTINCT * FROM risk_factor_responses),
ri AS (
  SELECT CASE WHEN coalesce(SEX IN (1, 2), false) = false THEN 'SEX not 1 or 2'
              WHEN coalesce(HISPAN_I BETWEEN 0 AND 12, false) = false THEN 'HISPAN_I not in 0-12'
              WHEN coalesce(MRACBPI2 IN (1, 2, 3, 6, 7, 12, 16, 17), false) = false THEN 'MRACBPI2 not a race code'
              WHEN coalesce(AGE_P BETWEEN 0 AND 85, false) = false THEN 'AGE_P not in 0-85'
              WHEN coalesce(DIBEV1 IN (1, 2, 3, 7, 8, 9), false) = false THEN 'DIBEV1 not an answer code'
         END AS reason
  FROM i),
rr AS (
  SELECT CASE WHEN coalesce((isfinite(SEX) OR isinf(SEX)) AND SEX IN (1, 2), false) = false THEN 'SEX not 1 or 2'
              WHEN coalesce((isfinite(_AGEG5YR) OR isinf(_AGEG5YR)) AND _AGEG5YR = floor(_AGEG5YR) AND _AGEG5YR BETWEEN 1 AND 14, false) = false THEN '_AGEG5YR not an integer in 1-14'
              WHEN coalesce((isfinite(_IMPRACE) OR isinf(_IMPRACE)) AND _IMPRACE = floor(_IMPRACE) AND _IMPRACE BETWEEN 1 AND 6, false) = false THEN '_IMPRACE not an integer in 1-6'
              WHEN coalesce((isfinite(_LLCPWT) OR isinf(_LLCPWT)) AND _LLCPWT > 0, false) = false THEN '_LLCPWT not positive'
         END AS reason
  FROM r)
SELECT 'health_interviews' AS table_name, reason, CAST(count(*) AS BIGINT) AS n_records FROM ri GROUP BY reason
UNION ALL
SELECT 'risk_factor_responses', reason, CAST(count(*) AS BIGINT) FROM rr GROUP BY reason
