-- Diabetes prevalence over every linked (response, interview) pair, per response _AGEG5YR.
WITH i AS (SELECT DISTINCT * FROM health_interviews),
r AS (SELECT DISTINCT * FROM risk_factor_responses),
h AS (
  SELECT interview_id, DIBEV1, CAST(SEX AS DOUBLE) AS sex_1,
         CAST(CASE WHEN HISPAN_I IS NULL OR MRACBPI2 IS NULL THEN NULL
                 WHEN HISPAN_I IN (1, 2, 3, 4, 5, 6, 7, 8, 12) THEN
                   CASE WHEN MRACBPI2 = 1 THEN 1 WHEN MRACBPI2 = 2 THEN 2
                        WHEN MRACBPI2 IN (6, 7, 12) THEN 3 WHEN MRACBPI2 = 3 THEN 4
                        WHEN MRACBPI2 IN (16, 17) THEN 6 ELSE 5 END
                 ELSE 5 END AS DOUBLE) AS race,
         CAST(CASE WHEN AGE_P IS NULL THEN NULL WHEN AGE_P >= 80 THEN 13
                 WHEN AGE_P >= 25 THEN AGE_P // 5 - 3 WHEN AGE_P >= 18 THEN 1
                 WHEN AGE_P BETWEEN 7 AND 9 THEN 14 ELSE -1 END AS DOUBLE) AS band,
         CASE WHEN DIBEV1 = 1 THEN 1 ELSE 0 END AS is_case
  FROM i),
pairs AS (
  SELECT r.*, h.interview_id, h.DIBEV1, h.is_case
  FROM r JOIN h ON r._IMPRACE = h.race AND r._AGEG5YR = h.band AND r.SEX = h.sex_1)
SELECT _AGEG5YR, CAST(count(*) AS BIGINT) AS n_pairs, avg(is_case) AS prevalence
FROM pairs GROUP BY _AGEG5YR
