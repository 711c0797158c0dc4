SELECT 'dim_driver' AS table_name, count(*) AS row_count,
    'is_current' AS flag_column, count(*) FILTER (is_current) AS flag_sum
FROM driver_history
UNION ALL SELECT 'dim_time', count(*), 'is_weekend', count(*) FILTER (is_weekend) FROM {{gold_dim_time}}
UNION ALL SELECT 'fact_charging', count(*), 'is_charging', count(*) FILTER (is_charging) FROM {{facts}}
UNION ALL SELECT 'dim_vehicle', count(*), NULL, NULL FROM {{gold_dim_vehicle}}
UNION ALL SELECT 'dim_station', count(*), NULL, NULL FROM {{gold_dim_station}}
