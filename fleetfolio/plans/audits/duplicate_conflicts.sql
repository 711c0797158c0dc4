SELECT vehicle_id, timestamp, count(*) AS copies, count(DISTINCT reading) AS variants, concat_ws(',',
    if(count(DISTINCT [vin]) > 1, 'vin', NULL),
    if(count(DISTINCT [make]) > 1, 'make', NULL),
    if(count(DISTINCT [model]) > 1, 'model', NULL),
    if(count(DISTINCT [year]) > 1, 'year', NULL),
    if(count(DISTINCT [battery_kwh]) > 1, 'battery_kwh', NULL),
    if(count(DISTINCT [odo_km]) > 1, 'odo_km', NULL),
    if(count(DISTINCT [driver_id]) > 1, 'driver_id', NULL),
    if(count(DISTINCT [driver_name]) > 1, 'driver_name', NULL),
    if(count(DISTINCT [station_id]) > 1, 'station_id', NULL),
    if(count(DISTINCT [station_name]) > 1, 'station_name', NULL),
    if(count(DISTINCT [station_power_kw]) > 1, 'station_power_kw', NULL),
    if(count(DISTINCT [station_lat]) > 1, 'station_lat', NULL),
    if(count(DISTINCT [station_lon]) > 1, 'station_lon', NULL),
    if(count(DISTINCT [speed_kmh]) > 1, 'speed_kmh', NULL),
    if(count(DISTINCT [soc]) > 1, 'soc', NULL),
    if(count(DISTINCT [power_kw]) > 1, 'power_kw', NULL),
    if(count(DISTINCT [distance_delta_km]) > 1, 'distance_delta_km', NULL),
    if(count(DISTINCT [is_charging]) > 1, 'is_charging', NULL)
) AS differing
FROM {{utc_readings}} reading
WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY vehicle_id, timestamp
HAVING count(*) > 1
