SELECT row_number() OVER (
        ORDER BY timestamp NULLS FIRST, station_id NULLS FIRST, driver_id NULLS FIRST, vehicle_id NULLS FIRST
    ) AS fact_id, timestamp, station_id, driver_id, vehicle_id
FROM {{facts}}
