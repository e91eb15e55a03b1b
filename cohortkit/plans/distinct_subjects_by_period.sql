-- Exact distinct subjects in the 1, 7, 28 and 365 days up to each day with a reading.
WITH latest AS (
    SELECT upper(uuid) AS uuid, to_timestamp(eventid)::DATE AS day,
           NOT coalesce(isfinite(latitude) OR isinf(latitude), false) AND coalesce(battery_level < 0.20, false) AS dropout,
           row_number() OVER (PARTITION BY upper(uuid), eventid ORDER BY ingested_at DESC) AS v
    FROM sensor_readings
), seen AS (
    SELECT uuid, day, bool_or(dropout) AS dropout FROM latest WHERE v = 1 GROUP BY uuid, day
), days AS (SELECT DISTINCT day FROM seen)
SELECT d.day AS last_day, p.n AS period_days,
       count(DISTINCT uuid)::DOUBLE AS n_subjects_est, count(DISTINCT uuid) FILTER (WHERE dropout)::DOUBLE AS n_dropout_subjects_est
FROM days d CROSS JOIN (VALUES (1), (7), (28), (365)) AS p(n)
JOIN seen s ON s.day > d.day - p.n AND s.day <= d.day
GROUP BY d.day, p.n
