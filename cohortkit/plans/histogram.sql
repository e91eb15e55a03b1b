-- Ten equal-width bins of raw perceived screen time over its own range.
WITH v AS (
  SELECT CASE WHEN (NOT isfinite(perceived_average_screen_time) AND NOT isinf(perceived_average_screen_time)) THEN NULL ELSE perceived_average_screen_time END AS v FROM study_participants),
r0 AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM v WHERE v IS NOT NULL),
r AS (
  SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM r0 WHERE lo0 IS NOT NULL),
w AS (SELECT lo, hi, (hi - lo) / 10 AS w FROM r),
c AS (SELECT least(10, CAST(floor((v - lo) / w) AS BIGINT) + 1) AS bin, count(*) AS n
      FROM v, w WHERE v IS NOT NULL GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * w AS bin_low, lo + b.bin * w AS bin_high,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM w CROSS JOIN range(1, 11) b(bin) LEFT JOIN c ON c.bin = b.bin
