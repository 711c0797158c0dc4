SELECT DISTINCT ON (timestamp, station_id, driver_id, vehicle_id)
    timestamp, station_id, driver_id, vehicle_id, speed_kmh, soc, power_kw, distance_delta_km, odo_km, is_charging
FROM {{utc_readings}}
ORDER BY speed_kmh DESC, soc DESC, power_kw DESC, distance_delta_km DESC, odo_km DESC, is_charging DESC
