WITH raw AS (
    SELECT *, (timestamp, station_id, driver_id, vehicle_id) AS fact FROM {{clean_events}}
), loaded AS (
    SELECT (timestamp, station_id, driver_id, vehicle_id) AS fact FROM {{facts}}
)
SELECT CAST(timestamp AS DATE) AS event_date,
    count(arrival_seq) AS streamed,
    count(*) - count(arrival_seq) AS backfilled,
    count(DISTINCT (vehicle_id, timestamp)) AS silver_keys,
    count(DISTINCT raw.fact) AS facts,
    count(DISTINCT loaded.fact) AS already_loaded
FROM raw LEFT JOIN loaded ON raw.fact IS NOT DISTINCT FROM loaded.fact
GROUP BY 1
