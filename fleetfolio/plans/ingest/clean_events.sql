-- The parsed events after the cleaning rules.
SELECT * EXCLUDE (event, no_station) REPLACE (
    coalesce(nullif(vin, ''), 'VIN_UNKNOWN_' || vehicle_id) AS vin,
    coalesce(nullif(make, ''), 'Unknown Make') AS make,
    coalesce(nullif(model, ''), 'Unknown Model') AS model,
    coalesce(year, 2020) AS year,
    coalesce(battery_kwh, 50) AS battery_kwh,
    greatest(odo_km, 0) AS odo_km,
    coalesce(nullif(driver_name, ''), 'Unknown Driver ' || driver_id) AS driver_name,
    if(no_station, 'UNKNOWN_STATION', station_id) AS station_id,
    coalesce(if(no_station, NULL, nullif(station_name, '')), 'Unknown Station') AS station_name,
    if(no_station, 0, coalesce(station_power_kw, 0)) AS station_power_kw,
    if(no_station, 0, coalesce(station_lat, 0)) AS station_lat,
    if(no_station, 0, coalesce(station_lon, 0)) AS station_lon,
    greatest(speed_kmh, 0) AS speed_kmh,
    least(coalesce(soc, 50), 100) AS soc,
    coalesce(power_kw, 0) AS power_kw,
    coalesce(distance_delta_km, 0) AS distance_delta_km,
    coalesce(is_charging, false) AS is_charging
)
FROM (SELECT *, coalesce(station_id, '') IN ('', 'UNKNOWN_STATION') AS no_station FROM {{parsed_events}})
