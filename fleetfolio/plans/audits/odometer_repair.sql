WITH events AS (
    SELECT vehicle_id, timestamp, max(odo_km) AS odo_km
    FROM {{utc_readings}}
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT e.*, if(e.odo_km > 0, e.odo_km, good.odo_km) AS repaired_km,
    coalesce(e.odo_km > 0 AND e.odo_km < good.odo_km, false) AS rolled_back
FROM events e
ASOF LEFT JOIN (FROM events WHERE odo_km > 0) good ON e.vehicle_id = good.vehicle_id AND e.timestamp > good.timestamp
