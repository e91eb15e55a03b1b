-- Distinct interview records that pass every code check.
SELECT DISTINCT * FROM health_interviews
WHERE SEX IN (1, 2) AND HISPAN_I BETWEEN 0 AND 12
  AND MRACBPI2 IN (1, 2, 3, 6, 7, 12, 16, 17) AND AGE_P BETWEEN 0 AND 85
  AND DIBEV1 IN (1, 2, 3, 7, 8, 9)
