WITH incoming AS (
    SELECT n.*, o.vehicle_id IS NULL AS is_new, concat_ws(',',
        if(n.vin IS DISTINCT FROM o.vin, 'vin', NULL),
        if(n.make IS DISTINCT FROM o.make, 'make', NULL),
        if(n.model IS DISTINCT FROM o.model, 'model', NULL),
        if(n.year IS DISTINCT FROM o.year, 'year', NULL),
        if(n.battery_kwh IS DISTINCT FROM o.battery_kwh, 'battery_kwh', NULL),
        if(n.odo_km IS DISTINCT FROM o.odo_km, 'odo_km', NULL)
    ) AS differing
    FROM {{gold_dim_vehicle}} n LEFT JOIN served_vehicles o ON n.vehicle_id = o.vehicle_id
    WHERE n.vehicle_id IS NOT NULL
)
SELECT * EXCLUDE (is_new, differing),
    CASE WHEN is_new THEN 'inserted' WHEN differing <> '' THEN 'updated' ELSE 'kept' END AS action,
    if(is_new, '', differing) AS changed
FROM incoming
UNION ALL
SELECT *, 'kept', '' FROM served_vehicles ANTI JOIN incoming USING (vehicle_id) WHERE vehicle_id IS NOT NULL
