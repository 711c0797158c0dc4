-- Leaves out fact_id.
SELECT vehicle_id, station_id, driver_sk, epoch_us(timestamp) AS time_sk, timestamp,
    CAST(timestamp AS DATE) AS event_date, speed_kmh, soc, power_kw, distance_delta_km, odo_km, is_charging,
    TIMESTAMP '2025-03-25' AS event_ingestion_time
FROM {{facts}} LEFT JOIN {{current_drivers}} USING (driver_id)
