WITH silver AS {{clean_events}}, facts AS (
    SELECT DISTINCT ON (timestamp, station_id, driver_id, vehicle_id) station_id, distance_delta_km, is_charging
    FROM silver
    ORDER BY speed_kmh DESC, soc DESC, power_kw DESC, distance_delta_km DESC, odo_km DESC, is_charging DESC
), stations AS (
    SELECT DISTINCT ON (station_id) station_id, station_name FROM silver ORDER BY timestamp DESC, station_name DESC
)
SELECT station_id, station_name, count(*) AS events, count(*) FILTER (is_charging) AS charging_events,
    sum(distance_delta_km) AS distance_km
FROM facts JOIN stations USING (station_id)
GROUP BY ALL
