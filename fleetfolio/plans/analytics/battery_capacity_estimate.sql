SELECT vehicle_id, count(*) AS sessions, count(*) FILTER (usable) AS usable_sessions,
    coalesce(sum(energy_kwh) FILTER (usable), 0) AS energy_kwh,
    CAST(coalesce(sum(end_soc - start_soc) FILTER (usable), 0) AS BIGINT) AS soc_gained,
    100 * sum(energy_kwh) FILTER (usable) / sum(end_soc - start_soc) FILTER (usable) AS capacity_kwh
FROM (
    SELECT *, start_soc >= 0 AND start_soc < end_soc AND end_soc < 100 AND energy_kwh > 0 AS usable
    FROM {{charging_sessions}}
)
GROUP BY vehicle_id
