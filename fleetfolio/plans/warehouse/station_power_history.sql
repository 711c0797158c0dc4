WITH loads AS (
    SELECT DISTINCT ON (station_id, effective_from)
        station_id, station_power_kw, date_trunc('week', timestamp) + INTERVAL 7 DAY AS effective_from
    FROM {{utc_readings}}
    WHERE timestamp IS NOT NULL AND station_power_kw > 0
    ORDER BY timestamp DESC, station_power_kw DESC
), versions AS (
    SELECT * FROM loads
    QUALIFY station_power_kw IS DISTINCT FROM
        lag(station_power_kw) OVER (PARTITION BY station_id ORDER BY effective_from)
)
SELECT row_number() OVER (ORDER BY effective_from, station_id) AS surrogate_key, *,
    lead(effective_from) OVER in_order AS effective_to, lead(effective_from) OVER in_order IS NULL AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY station_id ORDER BY effective_from)
