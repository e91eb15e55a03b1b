-- Five-year age band per distinct interview.
SELECT DISTINCT interview_id, AGE_P, CAST(CASE WHEN AGE_P IS NULL THEN NULL WHEN AGE_P >= 80 THEN 13
                 WHEN AGE_P >= 25 THEN AGE_P // 5 - 3 WHEN AGE_P >= 18 THEN 1
                 WHEN AGE_P BETWEEN 7 AND 9 THEN 14 ELSE -1 END AS INTEGER) AS band
FROM health_interviews
