-- 0/1 diabetes case flag per distinct interview.
SELECT DISTINCT interview_id, DIBEV1, CASE WHEN DIBEV1 = 1 THEN 1 ELSE 0 END AS is_case
FROM health_interviews
