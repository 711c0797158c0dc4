SELECT DISTINCT ON (station_id) station_id, station_name, station_power_kw, station_lat, station_lon
FROM ev_readings
ORDER BY timestamp DESC, station_name DESC, station_power_kw DESC, station_lat DESC, station_lon DESC
