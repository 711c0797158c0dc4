SELECT column_name, text_value, CAST(length(text_value) AS INT) AS chars,
    CASE WHEN column_name = 'vin' THEN 17 WHEN column_name LIKE '%name' THEN 100 ELSE 50 END AS max_chars,
    count(*) AS readings
FROM (
    UNPIVOT ev_readings ON vehicle_id, vin, make, model, driver_id, driver_name, station_id, station_name
    INTO NAME column_name VALUE text_value
)
WHERE chars > max_chars
GROUP BY ALL
