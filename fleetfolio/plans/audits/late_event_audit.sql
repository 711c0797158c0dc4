SELECT *, epoch_us(newest_before) - epoch_us(timestamp) AS behind_us
FROM (
    SELECT arrival_seq, vehicle_id, timestamp,
        max(timestamp) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM {{parsed_events}}
    WHERE arrival_seq IS NOT NULL
)
WHERE timestamp <= newest_before - INTERVAL 10 MINUTE
