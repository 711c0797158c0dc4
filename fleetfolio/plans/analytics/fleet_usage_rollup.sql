SELECT CAST(3 - grouping(make) - grouping(model) - grouping(year) AS INT) AS level, make, model, year,
    count(DISTINCT vehicle_id) AS vehicles, count(*) AS events, count(*) FILTER (is_charging) AS charging_events,
    sum(distance_delta_km) AS distance_km, avg(soc) AS avg_soc
FROM {{facts}} JOIN {{gold_dim_vehicle}} USING (vehicle_id)
GROUP BY ROLLUP (make, model, year)
HAVING count(*) > 0
