SELECT station_id, time_bucket(INTERVAL 15 MINUTE, timestamp) AS window_start,
    count(*) AS readings, avg(power_kw) AS avg_power_kw, max(power_kw) AS max_power_kw
FROM {{utc_readings}}
WHERE is_charging AND timestamp IS NOT NULL
GROUP BY ALL
