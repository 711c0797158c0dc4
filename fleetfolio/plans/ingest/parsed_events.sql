-- Every streamed and recovered body with its declared fields, unrepaired. Recovered ones have no arrival_seq.
WITH bodies AS (
    SELECT arrival_seq, make_timestamp(epoch_us(enqueued_at)) AS enqueued_at, decode(value) AS raw_json
    FROM ev_messages
    UNION ALL
    SELECT NULL, NULL, raw_json FROM ev_backfill
), events AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_json AS JSON)) = 'OBJECT' THEN TRY_CAST(raw_json AS JSON) END AS event
    FROM bodies
)
SELECT
    *,
    event ->> 'vehicle_id' AS vehicle_id,
    event ->> 'vin' AS vin,
    event ->> 'make' AS make,
    event ->> 'model' AS model,
    TRY_CAST(regexp_extract(event -> 'year', '^-?[0-9]+$') AS INTEGER) AS year,
    TRY_CAST(regexp_extract(event -> 'battery_kwh', '^-?[0-9]+$') AS INTEGER) AS battery_kwh,
    TRY_CAST(CAST(event -> 'odo_km' AS VARCHAR) AS DOUBLE) AS odo_km,
    event ->> 'driver_id' AS driver_id,
    event ->> 'driver_name' AS driver_name,
    event ->> 'station_id' AS station_id,
    event ->> 'station_name' AS station_name,
    TRY_CAST(regexp_extract(event -> 'station_power_kw', '^-?[0-9]+$') AS INTEGER) AS station_power_kw,
    TRY_CAST(CAST(event -> 'station_lat' AS VARCHAR) AS DOUBLE) AS station_lat,
    TRY_CAST(CAST(event -> 'station_lon' AS VARCHAR) AS DOUBLE) AS station_lon,
    make_timestamp(epoch_us(TRY_CAST(
        regexp_replace(event ->> 'timestamp', '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ
    ))) AS timestamp,
    TRY_CAST(CAST(event -> 'speed_kmh' AS VARCHAR) AS DOUBLE) AS speed_kmh,
    TRY_CAST(regexp_extract(event -> 'soc', '^-?[0-9]+$') AS INTEGER) AS soc,
    TRY_CAST(CAST(event -> 'power_kw' AS VARCHAR) AS DOUBLE) AS power_kw,
    TRY_CAST(CAST(event -> 'distance_delta_km' AS VARCHAR) AS DOUBLE) AS distance_delta_km,
    if(json_type(event, 'is_charging') = 'BOOLEAN', (event ->> 'is_charging') = 'true', NULL) AS is_charging
FROM events
