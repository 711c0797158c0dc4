-- Leaves out the forecast itself.
WITH demand AS (
    SELECT station_id, CAST(timestamp AS DATE) AS event_date, count(DISTINCT vehicle_id) AS vehicles
    FROM {{utc_readings}}
    WHERE is_charging AND station_id <> 'UNKNOWN_STATION'
    GROUP BY ALL
), days AS (
    SELECT station_id, DATE '2025-03-10' + CAST(unnest(range(7)) AS INT) AS event_date
    FROM (SELECT DISTINCT station_id FROM demand WHERE event_date < '2025-03-10')
)
SELECT days.*, coalesce(now.vehicles, 0) AS actual, coalesce(earlier.vehicles, 0) AS week_before
FROM days
LEFT JOIN demand now ON now.station_id = days.station_id AND now.event_date = days.event_date
LEFT JOIN demand earlier ON earlier.station_id = days.station_id AND earlier.event_date = days.event_date - 7
