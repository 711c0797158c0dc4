SELECT timestamp, station_id, driver_id, vehicle_id, CAST(is_charging AS INT) AS is_charging,
    driver_name, make, station_name, day_of_week, CAST(is_weekend AS INT) AS is_weekend
FROM {{facts}}
LEFT JOIN {{latest_drivers}} USING (driver_id)
LEFT JOIN {{gold_dim_vehicle}} USING (vehicle_id)
LEFT JOIN {{gold_dim_station}} USING (station_id)
LEFT JOIN {{gold_dim_time}} USING (timestamp)
