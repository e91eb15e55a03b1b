-- Every interview row with its race and age-band codes, SEX renamed SEX_1.
SELECT interview_id, SRVY_YR, SEX AS SEX_1, MRACBPI2, HISPAN_I, AGE_P, DIBEV1, received_at,
       CAST(CASE WHEN HISPAN_I IS NULL OR MRACBPI2 IS NULL THEN NULL
                 WHEN HISPAN_I IN (1, 2, 3, 4, 5, 6, 7, 8, 12) THEN
                   CASE WHEN MRACBPI2 = 1 THEN 1 WHEN MRACBPI2 = 2 THEN 2
                        WHEN MRACBPI2 IN (6, 7, 12) THEN 3 WHEN MRACBPI2 = 3 THEN 4
                        WHEN MRACBPI2 IN (16, 17) THEN 6 ELSE 5 END
                 ELSE 5 END AS INTEGER) AS hisp_mrac_to_imprace,
       CAST(CASE WHEN AGE_P IS NULL THEN NULL WHEN AGE_P >= 80 THEN 13
                 WHEN AGE_P >= 25 THEN AGE_P // 5 - 3 WHEN AGE_P >= 18 THEN 1
                 WHEN AGE_P BETWEEN 7 AND 9 THEN 14 ELSE -1 END AS INTEGER) AS agep_to_ageg5yr
FROM health_interviews
