-- Leaves out surrogate_key.
WITH incoming AS {{gold_dim_driver_init}}, history AS (
    SELECT *, is_current AND EXISTS (
        FROM incoming i
        WHERE i.driver_id IS NOT DISTINCT FROM h.driver_id
            AND coalesce(i.driver_name, 'NA') <> coalesce(h.driver_name, 'NA')
    ) AS closes
    FROM {{utc_history}} h
)
SELECT driver_id, driver_name, effective_from,
    if(closes, TIMESTAMP '2025-03-25', effective_to) AS effective_to, is_current AND NOT closes AS is_current
FROM history
UNION ALL
SELECT * FROM incoming i
WHERE NOT EXISTS (FROM history h WHERE h.driver_id IS NOT DISTINCT FROM i.driver_id AND h.is_current AND NOT closes)
