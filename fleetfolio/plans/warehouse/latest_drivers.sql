-- DuckDB sorts nulls last in both directions, so in descending order they count as least.
SELECT DISTINCT ON (driver_id) driver_id, driver_name FROM ev_readings ORDER BY timestamp DESC, driver_name DESC
