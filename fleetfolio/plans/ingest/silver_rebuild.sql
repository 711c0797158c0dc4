SELECT * EXCLUDE (arrival_seq, enqueued_at, raw_json), arrival_seq
FROM {{clean_events}}
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id, timestamp ORDER BY arrival_seq NULLS LAST, raw_json NULLS FIRST
) = 1
