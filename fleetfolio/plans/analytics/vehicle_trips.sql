WITH events AS (
    SELECT DISTINCT ON (vehicle_id, timestamp) *
    FROM {{utc_readings}}
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
    ORDER BY is_charging DESC, station_id DESC, driver_id DESC, speed_kmh DESC, distance_delta_km DESC
), steps AS (
    SELECT *, coalesce(lag(is_charging) OVER w OR timestamp > lag(timestamp) OVER w + INTERVAL 10 MINUTE, true) AS opens
    FROM events
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp)
)
SELECT vehicle_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    first(driver_id ORDER BY timestamp) AS driver_id,
    first(station_id ORDER BY timestamp) AS from_station, last(station_id ORDER BY timestamp) AS to_station,
    count(*) AS readings, sum(distance_delta_km) AS distance_km, max(speed_kmh) AS max_speed_kmh
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS trip
    FROM steps
    WHERE NOT is_charging
)
GROUP BY vehicle_id, trip
