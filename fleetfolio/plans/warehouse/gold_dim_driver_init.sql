-- Leaves out surrogate_key.
SELECT driver_id, driver_name, TIMESTAMP '2025-03-25' AS effective_from,
    CAST(NULL AS TIMESTAMP) AS effective_to, true AS is_current
FROM {{latest_drivers}}
