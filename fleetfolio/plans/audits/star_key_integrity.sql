WITH trips AS {{gold_fact_trip}}, lookups AS (
    SELECT 'vehicle_id' AS fact_column, 'dim_vehicle' AS dimension, vehicle_id IS NULL AS is_null,
        (SELECT count(*) FROM served_vehicles d WHERE d.vehicle_id = f.vehicle_id) AS targets
    FROM trips f
    UNION ALL
    SELECT 'station_id', 'dim_station', station_id IS NULL,
        (SELECT count(*) FROM {{gold_dim_station}} d WHERE d.station_id = f.station_id)
    FROM trips f
    UNION ALL
    SELECT 'driver_sk', 'dim_driver', driver_sk IS NULL,
        (SELECT count(*) FROM driver_history WHERE surrogate_key = driver_sk)
    FROM trips
    UNION ALL
    SELECT 'time_sk', 'dim_time', time_sk IS NULL,
        (SELECT count(*) FROM {{gold_dim_time}} WHERE surrogate_key = time_sk)
    FROM trips
)
SELECT fact_column, dimension, count(*) AS facts, count(*) FILTER (is_null) AS null_keys,
    count(*) FILTER (targets = 0 AND NOT is_null) AS orphans, count(*) FILTER (targets > 1) AS ambiguous
FROM lookups
GROUP BY ALL
