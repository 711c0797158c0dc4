WITH stations AS (
    SELECT DISTINCT ON (station_id) station_id, station_lat AS lat, station_lon AS lon, station_power_kw
    FROM ev_readings
    WHERE station_id <> 'UNKNOWN_STATION' AND station_lat <> 0 AND station_lon <> 0
        AND abs(station_lat) <= 90 AND abs(station_lon) <= 180
    ORDER BY timestamp DESC, station_lat DESC, station_lon DESC, station_power_kw DESC
), pairs AS (
    SELECT a.station_id, b.station_id AS other_station_id,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
        ))) AS distance_km,
        b.station_power_kw AS other_power_kw
    FROM stations a JOIN stations b ON b.lat BETWEEN a.lat - 0.03 AND a.lat + 0.03 AND a.station_id <> b.station_id
)
SELECT station_id, other_station_id, distance_km, other_power_kw
FROM stations LEFT JOIN (FROM pairs WHERE distance_km <= 3) USING (station_id)
