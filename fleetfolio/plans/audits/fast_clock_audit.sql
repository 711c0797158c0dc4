WITH timed AS (
    SELECT vehicle_id, timestamp, epoch_us(timestamp) - epoch_us(enqueued_at) AS ahead,
        max({'time': timestamp, 'is_named': vehicle_id IS NOT NULL, 'vehicle': vehicle_id}) OVER earlier AS newest
    FROM {{parsed_events}}
    WHERE arrival_seq IS NOT NULL AND timestamp IS NOT NULL
    WINDOW earlier AS (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), victims AS (
    SELECT newest.vehicle AS culprit FROM timed WHERE ahead > -6e8 AND timestamp <= newest.time - INTERVAL 10 MINUTE
)
SELECT vehicle_id, count(*) AS early_messages, max(ahead) AS max_ahead_us,
    (SELECT count(*) FROM victims WHERE culprit IS NOT DISTINCT FROM vehicle_id) AS victims
FROM timed
WHERE ahead > 0
GROUP BY vehicle_id
