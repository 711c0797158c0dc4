WITH silver AS (FROM {{utc_readings}} UNION ALL FROM {{silver_clean}}), drivers AS (
    SELECT later.*, earlier.driver_name AS earlier_name, earlier.known,
        coalesce(earlier.driver_name, 'NA') = coalesce(later.driver_name, 'NA') AND known IS NOT NULL AS unchanged
    FROM (SELECT DISTINCT ON (driver_id) driver_id, driver_name FROM silver ORDER BY timestamp DESC, 2 DESC) later
    LEFT JOIN (SELECT *, true AS known FROM {{latest_drivers}}) earlier
        ON earlier.driver_id IS NOT DISTINCT FROM later.driver_id
), versions AS (
    SELECT driver_id, earlier_name AS driver_name, TIMESTAMP '2025-03-17' AS effective_from,
        if(unchanged, NULL, TIMESTAMP '2025-03-25') AS effective_to, CAST(unchanged AS INT) AS is_current
    FROM drivers
    WHERE known
    UNION ALL
    SELECT driver_id, driver_name, TIMESTAMP '2025-03-25', NULL, 1 FROM drivers WHERE NOT unchanged
)
SELECT versions.*, count(f.driver_id) AS facts, count(DISTINCT vehicle_id) AS vehicles,
    count(DISTINCT station_id) AS stations, CAST(max(timestamp) AS DATE) AS last_date
FROM versions
LEFT JOIN (SELECT DISTINCT timestamp, station_id, driver_id, vehicle_id FROM silver) f
    ON f.driver_id = versions.driver_id AND is_current = 1
GROUP BY ALL
