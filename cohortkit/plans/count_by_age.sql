-- Distinct interviews and diabetes cases per raw age.
SELECT AGE_P, CAST(count(*) AS BIGINT) AS n_interviews,
       CAST(count(*) FILTER (WHERE DIBEV1 = 1) AS BIGINT) AS n_cases
FROM (SELECT DISTINCT * FROM health_interviews)
GROUP BY AGE_P
