WITH incoming AS (
    SELECT driver_id, driver_name, sha256(coalesce(driver_name, 'NA')) AS hash FROM {{latest_drivers}}
), versions AS (
    SELECT driver_id, sha256(coalesce(driver_name, 'NA')) AS hash FROM driver_history WHERE is_current
)
SELECT coalesce(i.driver_id, v.driver_id) AS driver_id, i.driver_name AS incoming_name, i.hash AS change_hash,
    CASE
        WHEN i.hash IS NULL THEN 'absent'
        WHEN count(v.hash) = 0 THEN 'new'
        WHEN bool_or(v.hash = i.hash) THEN 'unchanged'
        ELSE 'changed'
    END AS change,
    count(*) FILTER (v.hash <> i.hash) AS versions_to_close
FROM incoming i FULL JOIN versions v ON i.driver_id IS NOT DISTINCT FROM v.driver_id
GROUP BY 1, 2, 3
