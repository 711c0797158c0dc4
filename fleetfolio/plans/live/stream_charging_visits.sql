WITH steps AS (
    SELECT *, coalesce(timestamp > lag(timestamp) OVER w + INTERVAL 10 MINUTE, true) AS opens
    FROM {{utc_readings}}
    WHERE is_charging AND vehicle_id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id, station_id ORDER BY timestamp)
)
SELECT vehicle_id, station_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    min(soc) AS min_soc, max(soc) AS max_soc, max(power_kw) AS peak_kw
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY vehicle_id, station_id ORDER BY timestamp) AS visit
    FROM steps
)
GROUP BY vehicle_id, station_id, visit
