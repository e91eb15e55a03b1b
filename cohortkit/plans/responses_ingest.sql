-- Distinct response records that pass every code and weight check.
SELECT DISTINCT * FROM risk_factor_responses
WHERE SEX IN (1, 2)
  AND NOT (NOT isfinite(_AGEG5YR) AND NOT isinf(_AGEG5YR)) AND _AGEG5YR = floor(_AGEG5YR) AND _AGEG5YR BETWEEN 1 AND 14
  AND NOT (NOT isfinite(_IMPRACE) AND NOT isinf(_IMPRACE)) AND _IMPRACE = floor(_IMPRACE) AND _IMPRACE BETWEEN 1 AND 6
  AND NOT (NOT isfinite(_LLCPWT) AND NOT isinf(_LLCPWT)) AND _LLCPWT > 0
