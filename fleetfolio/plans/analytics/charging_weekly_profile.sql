SELECT dayname(timestamp) AS day_of_week, CAST(hour(timestamp) AS INT) AS hour, isodow(timestamp) >= 6 AS is_weekend,
    count(*) AS events,
    count(*) FILTER (is_charging) / count(*) AS charging_share,
    count(DISTINCT station_id) FILTER (is_charging AND station_id <> 'UNKNOWN_STATION') AS stations_in_use,
    avg(power_kw) FILTER (is_charging) AS avg_charging_kw,
    avg(speed_kmh) FILTER (NOT is_charging) AS avg_speed_kmh
FROM {{facts}}
WHERE timestamp IS NOT NULL
GROUP BY ALL
