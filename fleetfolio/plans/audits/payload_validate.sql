SELECT arrival_seq,
    CASE
        WHEN event IS NULL THEN 'corrupt'
        WHEN (year IS NULL AND (event ->> 'year') IS NOT NULL)
            OR (battery_kwh IS NULL AND (event ->> 'battery_kwh') IS NOT NULL)
            OR (odo_km IS NULL AND (event ->> 'odo_km') IS NOT NULL)
            OR (station_power_kw IS NULL AND (event ->> 'station_power_kw') IS NOT NULL)
            OR (station_lat IS NULL AND (event ->> 'station_lat') IS NOT NULL)
            OR (station_lon IS NULL AND (event ->> 'station_lon') IS NOT NULL)
            OR (speed_kmh IS NULL AND (event ->> 'speed_kmh') IS NOT NULL)
            OR (soc IS NULL AND (event ->> 'soc') IS NOT NULL)
            OR (power_kw IS NULL AND (event ->> 'power_kw') IS NOT NULL)
            OR (distance_delta_km IS NULL AND (event ->> 'distance_delta_km') IS NOT NULL)
            OR (is_charging IS NULL AND (event ->> 'is_charging') IS NOT NULL) THEN 'mistyped'
        WHEN timestamp IS NULL THEN 'no_time'
        WHEN coalesce(vehicle_id, '') = '' THEN 'no_vehicle'
        ELSE 'ok'
    END AS verdict,
    * EXCLUDE (arrival_seq, enqueued_at, raw_json, event)
FROM {{parsed_events}}
WHERE arrival_seq IS NOT NULL
