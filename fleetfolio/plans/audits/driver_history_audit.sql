SELECT *, current_versions = 1 AND reused_keys + gaps + overlapping = 0 AS is_sound
FROM (
    SELECT driver_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
        count(*) FILTER (uses > 1) AS reused_keys,
        count(*) FILTER (ends < next_start) AS gaps, count(*) FILTER (ends > next_start) AS overlapping
    FROM (
        SELECT *, coalesce(effective_to, 'infinity') AS ends, count(*) OVER (PARTITION BY surrogate_key) AS uses,
            lead(effective_from) OVER (
                PARTITION BY driver_id ORDER BY effective_from, effective_to NULLS LAST
            ) AS next_start
        FROM {{utc_history}}
    )
    GROUP BY driver_id
)
