-- Hourly per-subject summary of readings that arrived at most two hours after their hour ended.
WITH x AS (
  SELECT upper(uuid) AS uuid, eventid, CASE WHEN isfinite(battery_level) OR isinf(battery_level) THEN battery_level END AS battery, CASE WHEN isfinite(latitude) OR isinf(latitude) THEN latitude END AS lat,
         ingested_at, eventid - eventid % 3600 AS ws
  FROM sensor_readings),
c AS (SELECT * FROM x WHERE ingested_at <= to_timestamp(ws + 3600 + 7200)),
l AS (SELECT *, row_number() OVER (PARTITION BY uuid, eventid ORDER BY ingested_at DESC) AS version FROM c)
SELECT uuid, to_timestamp(ws) AS window_start, CAST(count(*) AS BIGINT) AS n_readings, fsum(battery) / count(battery) AS mean_battery,
       CAST(count(*) FILTER (WHERE lat IS NULL) AS BIGINT) AS n_missing_location
FROM l WHERE version = 1 GROUP BY uuid, ws
