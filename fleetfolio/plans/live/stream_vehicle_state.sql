SELECT DISTINCT ON (vehicle_id) vehicle_id, min(timestamp) OVER vehicle AS first_seen, timestamp AS last_seen,
    odo_km, soc, is_charging, station_id, driver_id, count(*) OVER vehicle AS readings
FROM {{utc_readings}}
WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
WINDOW vehicle AS (PARTITION BY vehicle_id)
ORDER BY timestamp DESC, odo_km DESC, soc DESC, is_charging DESC, station_id DESC, driver_id DESC
