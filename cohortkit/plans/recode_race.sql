-- Race code per distinct interview by the listed-ethnicity rule and corrected.
SELECT DISTINCT interview_id, HISPAN_I, MRACBPI2,
       CAST(CASE WHEN HISPAN_I IS NULL OR MRACBPI2 IS NULL THEN NULL
                 WHEN HISPAN_I IN (1, 2, 3, 4, 5, 6, 7, 8, 12) THEN
                   CASE WHEN MRACBPI2 = 1 THEN 1 WHEN MRACBPI2 = 2 THEN 2
                        WHEN MRACBPI2 IN (6, 7, 12) THEN 3 WHEN MRACBPI2 = 3 THEN 4
                        WHEN MRACBPI2 IN (16, 17) THEN 6 ELSE 5 END
                 ELSE 5 END AS INTEGER) AS race,
       CAST(CASE WHEN HISPAN_I BETWEEN 0 AND 11 THEN 5
                 WHEN HISPAN_I = 12 AND MRACBPI2 IS NOT NULL THEN
                   CASE WHEN MRACBPI2 = 1 THEN 1 WHEN MRACBPI2 = 2 THEN 2
                        WHEN MRACBPI2 IN (6, 7, 12) THEN 3 WHEN MRACBPI2 = 3 THEN 4
                        ELSE 6 END
                 ELSE NULL END AS INTEGER) AS race_corrected
FROM health_interviews
