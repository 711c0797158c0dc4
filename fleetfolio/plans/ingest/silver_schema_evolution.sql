SELECT * EXCLUDE (arrival_seq, enqueued_at, raw_json),
    CASE WHEN enqueued_at >= '2025-03-21'
        THEN TRY_CAST(CAST(TRY_CAST(raw_json AS JSON) -> 'cell_temp_c' AS VARCHAR) AS DOUBLE)
    END AS cell_temp_c
FROM {{clean_events}}
WHERE arrival_seq IS NOT NULL
