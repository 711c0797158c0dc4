SELECT * EXCLUDE (arrival_seq, enqueued_at, raw_json) FROM {{clean_events}} WHERE arrival_seq IS NOT NULL
