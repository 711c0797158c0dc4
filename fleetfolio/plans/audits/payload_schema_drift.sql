SELECT field,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    field IN (SELECT column_name FROM (DESCRIBE ev_readings)) AS declared,
    count(*) AS messages, min(enqueued_at) AS first_seen, max(enqueued_at) AS last_seen
FROM (
    SELECT enqueued_at, field, json_type(event, '/' || field) AS kind
    FROM (SELECT enqueued_at, event, unnest(list_distinct(json_keys(event))) AS field FROM {{parsed_events}})
    WHERE enqueued_at IS NOT NULL
)
GROUP BY 1, 2, 3
