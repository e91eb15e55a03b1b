-- Every known latitude estimated from the subject's other readings.
WITH latest AS (
    SELECT upper(uuid) AS uuid, eventid, CASE WHEN isfinite(latitude) OR isinf(latitude) THEN latitude END AS y,
           row_number() OVER (PARTITION BY upper(uuid), eventid ORDER BY ingested_at DESC) AS v
    FROM sensor_readings
), placed AS (
    SELECT uuid, y, row_number() OVER (PARTITION BY uuid ORDER BY eventid) AS p FROM latest WHERE v = 1
), known AS (
    SELECT y, p,
           lag(y) OVER w AS y0, lag(p) OVER w AS p0, lead(y) OVER w AS y1, lead(p) OVER w AS p1
    FROM placed WHERE y IS NOT NULL WINDOW w AS (PARTITION BY uuid ORDER BY p)
), errors AS (
    SELECT 'filled_forward' AS method, y0 - y AS e FROM known
    UNION ALL SELECT 'filled_forward_backward', coalesce(y0, y1) - y FROM known
    UNION ALL SELECT 'interpolated', coalesce(y0 + (y1 - y0) * (p - p0) / (p1 - p0), y0) - y FROM known
)
SELECT m.method, (SELECT count(*) FROM known) AS n_observed, count(e) AS n_estimated,
       avg(abs(e)) AS mean_abs_error, sqrt(avg(e * e)) AS rmse
FROM (VALUES ('filled_forward'), ('filled_forward_backward'), ('interpolated')) AS m(method)
LEFT JOIN errors USING (method)
GROUP BY m.method
