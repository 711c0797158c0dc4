-- Leaves out fact_id.
SELECT DISTINCT ON (timestamp, station_id, driver_id, vehicle_id)
    timestamp, station_id, driver_id, vehicle_id, CAST(timestamp AS DATE) AS event_date,
    speed_kmh, soc, power_kw, distance_delta_km, odo_km, is_charging, event_ingestion_time
FROM (
    SELECT *, TIMESTAMP '2025-03-17' AS event_ingestion_time FROM {{utc_readings}}
    UNION ALL
    SELECT *, TIMESTAMP '2025-03-25' FROM {{silver_clean}}
)
ORDER BY event_ingestion_time,
    speed_kmh DESC, soc DESC, power_kw DESC, distance_delta_km DESC, odo_km DESC, is_charging DESC
