WITH fired AS (
    SELECT CAST(enqueued_at AS DATE) AS arrival_date,
        CASE WHEN coalesce(vin, '') = '' THEN 'filled' END AS vin,
        CASE WHEN coalesce(make, '') = '' THEN 'filled' END AS make,
        CASE WHEN coalesce(model, '') = '' THEN 'filled' END AS model,
        CASE WHEN year IS NULL THEN 'filled' END AS year,
        CASE WHEN battery_kwh IS NULL THEN 'filled' END AS battery_kwh,
        CASE WHEN odo_km < 0 THEN 'floored' WHEN odo_km IS NULL THEN 'filled' END AS odo_km,
        CASE WHEN coalesce(driver_name, '') = '' THEN 'filled' END AS driver_name,
        CASE WHEN coalesce(station_id, '') = '' THEN 'filled' END AS station_id,
        CASE WHEN no_station THEN 'overwritten' WHEN coalesce(station_name, '') = '' THEN 'filled' END AS station_name,
        CASE WHEN no_station THEN 'overwritten' WHEN station_power_kw IS NULL THEN 'filled' END AS station_power_kw,
        CASE WHEN no_station THEN 'overwritten' WHEN station_lat IS NULL THEN 'filled' END AS station_lat,
        CASE WHEN no_station THEN 'overwritten' WHEN station_lon IS NULL THEN 'filled' END AS station_lon,
        CASE WHEN speed_kmh < 0 THEN 'floored' WHEN speed_kmh IS NULL THEN 'filled' END AS speed_kmh,
        CASE WHEN soc > 100 THEN 'capped' WHEN soc IS NULL THEN 'filled' END AS soc,
        CASE WHEN power_kw IS NULL THEN 'filled' END AS power_kw,
        CASE WHEN distance_delta_km IS NULL THEN 'filled' END AS distance_delta_km,
        CASE WHEN is_charging IS NULL THEN 'filled' END AS is_charging
    FROM (SELECT *, coalesce(station_id, '') IN ('', 'UNKNOWN_STATION') AS no_station FROM {{parsed_events}})
    WHERE arrival_seq IS NOT NULL
)
SELECT arrival_date, field, rule, count(*) AS messages
FROM (UNPIVOT fired ON COLUMNS(* EXCLUDE (arrival_date)) INTO NAME field VALUE rule)
GROUP BY ALL
