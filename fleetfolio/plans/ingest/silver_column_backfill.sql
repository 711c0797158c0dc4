SELECT * EXCLUDE (arrival_seq, enqueued_at, raw_json),
    TRY_CAST(CAST(TRY_CAST(raw_json AS JSON) -> 'cell_temp_c' AS VARCHAR) AS DOUBLE) AS cell_temp_c
FROM {{clean_events}}
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id, timestamp ORDER BY arrival_seq NULLS LAST, raw_json NULLS FIRST
) = 1
