SELECT arrival_seq, vehicle_id, driver_id, station_id, timestamp, soc, power_kw, is_charging, driver_sk,
    EXISTS (FROM served_vehicles v WHERE v.vehicle_id = e.vehicle_id) AS vehicle_known
FROM {{clean_events}} e LEFT JOIN {{current_drivers}} USING (driver_id)
WHERE arrival_seq IS NOT NULL
