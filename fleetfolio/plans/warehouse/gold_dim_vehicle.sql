SELECT DISTINCT ON (vehicle_id) vehicle_id, vin, make, model, year, battery_kwh, odo_km
FROM ev_readings
ORDER BY timestamp DESC, vin DESC, make DESC, model DESC, year DESC, battery_kwh DESC, odo_km DESC
