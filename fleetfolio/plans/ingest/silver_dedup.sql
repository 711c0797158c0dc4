-- Leaves out the columns other than the key, which may come from any copy within a run.
WITH messages AS (
    SELECT vehicle_id, timestamp,
        CAST(enqueued_at >= '2025-03-19 12:00:00' AS INT) + CAST(enqueued_at >= '2025-03-21 12:00:00' AS INT) AS run
    FROM {{clean_events}}
    WHERE arrival_seq IS NOT NULL
), runs AS (
    SELECT run, date_trunc('millisecond', max(max(timestamp)) OVER earlier) - INTERVAL 10 MINUTE AS watermark
    FROM messages
    GROUP BY run
    WINDOW earlier AS (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT DISTINCT vehicle_id, timestamp
FROM messages JOIN runs USING (run)
WHERE coalesce(timestamp > watermark, true)
