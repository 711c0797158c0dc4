WITH sessions AS {{charging_sessions}}, starts AS (
    SELECT station_id, started_at, (
        SELECT count(*) FROM sessions other
        WHERE other.station_id = s.station_id AND s.started_at BETWEEN other.started_at AND other.ended_at
    ) AS vehicles
    FROM sessions s
)
SELECT station_id, count(*) AS sessions, max(vehicles) AS peak_vehicles,
    first(started_at ORDER BY vehicles DESC, started_at) AS first_peak_at
FROM starts
GROUP BY station_id
