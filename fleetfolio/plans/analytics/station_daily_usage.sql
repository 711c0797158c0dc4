SELECT station_id, CAST(timestamp AS DATE) AS event_date, station_name, station_power_kw,
    count(*) AS events,
    sum(distance_delta_km) AS distance_km,
    count(*) FILTER (is_charging) AS charging_events,
    count(DISTINCT vehicle_id) FILTER (is_charging) AS vehicles_charged,
    avg(power_kw) FILTER (is_charging) AS avg_charging_kw
FROM {{facts}} JOIN {{gold_dim_station}} USING (station_id)
GROUP BY ALL
