SELECT DISTINCT ON (driver_id) driver_id, surrogate_key AS driver_sk, driver_name
FROM driver_history
WHERE is_current
ORDER BY surrogate_key DESC, driver_name DESC
