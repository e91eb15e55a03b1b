-- Readings of subjects with no participant row, per unknown subject.
WITH k AS (SELECT DISTINCT upper(uuid) AS uuid, eventid FROM sensor_readings)
SELECT uuid, CAST(count(*) AS BIGINT) AS n_readings, min(eventid) AS first_eventid, max(eventid) AS last_eventid
FROM k WHERE uuid NOT IN (SELECT upper(trim(uuid)) FROM study_participants)
GROUP BY uuid
