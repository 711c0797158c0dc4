SELECT driver_id, driver_name, count(*) AS events, count(DISTINCT vehicle_id) AS vehicles,
    count(DISTINCT CAST(timestamp AS DATE)) AS active_days, sum(distance_delta_km) AS distance_km,
    list_sort(list(speed_kmh))[(count(*) * 50 + 99) // 100] AS median_speed_kmh,
    list_sort(list(speed_kmh))[(count(*) * 95 + 99) // 100] AS p95_speed_kmh
FROM {{facts}} LEFT JOIN {{current_drivers}} USING (driver_id)
WHERE driver_id IS NOT NULL AND NOT is_charging
GROUP BY driver_id, driver_name
