SELECT timestamp, station_id, driver_id, vehicle_id
FROM {{facts}} ANTI JOIN served_vehicles USING (vehicle_id)
WHERE vehicle_id IS NOT NULL
