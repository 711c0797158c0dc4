SELECT DISTINCT ON (timestamp, station_id, f.driver_id, vehicle_id)
    timestamp, station_id, f.driver_id, vehicle_id, surrogate_key AS driver_sk, driver_name, is_current
FROM {{facts}} f
LEFT JOIN {{utc_history}} h
    ON f.driver_id = h.driver_id AND effective_from <= timestamp AND timestamp < coalesce(effective_to, 'infinity')
ORDER BY effective_from DESC, surrogate_key DESC, driver_name DESC, is_current DESC
