WITH events AS (
    SELECT DISTINCT ON (vehicle_id, timestamp) vehicle_id, timestamp, is_charging, station_id, power_kw, soc
    FROM {{utc_readings}}
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL AND station_id <> 'UNKNOWN_STATION'
    ORDER BY is_charging DESC, station_id DESC, power_kw DESC, soc DESC
), steps AS (
    SELECT *, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) AS elapsed,
        coalesce(lag(is_charging) OVER w AND lag(station_id) OVER w = station_id AND elapsed <= 6e8, false) AS goes_on,
        (power_kw + lag(power_kw) OVER w) / 2 AS mean_kw
    FROM events
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp)
)
SELECT vehicle_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, station_id, count(*) AS readings,
    arg_min(soc, timestamp) AS start_soc, arg_max(soc, timestamp) AS end_soc,
    sum(if(goes_on, mean_kw * elapsed / 3.6e9, 0)) AS energy_kwh
FROM (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS session
    FROM steps
    WHERE is_charging
)
GROUP BY vehicle_id, station_id, session
