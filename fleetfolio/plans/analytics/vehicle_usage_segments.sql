-- Leaves out the learned segment.
SELECT vehicle_id, avg(speed_kmh) FILTER (NOT is_charging) AS avg_speed_kmh,
    count(*) FILTER (is_charging) / count(*) AS charging_share,
    count(*) FILTER (hour(timestamp) NOT BETWEEN 6 AND 21) / count(*) AS night_share
FROM (SELECT DISTINCT vehicle_id, timestamp, speed_kmh, is_charging FROM {{utc_readings}})
WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY vehicle_id
HAVING NOT bool_and(is_charging)
