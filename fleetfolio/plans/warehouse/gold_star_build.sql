SELECT 'dim_vehicle' AS table_name, count(*) AS row_count FROM {{gold_dim_vehicle}}
UNION ALL SELECT 'dim_station', count(*) FROM {{gold_dim_station}}
UNION ALL SELECT 'dim_driver', count(*) FROM {{gold_dim_driver_merge}}
UNION ALL SELECT 'dim_time', count(*) FROM {{gold_dim_time}}
UNION ALL SELECT 'fact_trip', count(*) FROM {{facts}}
