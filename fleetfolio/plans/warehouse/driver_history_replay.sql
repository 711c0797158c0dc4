WITH loads AS (
    SELECT DISTINCT ON (driver_id, effective_from)
        driver_id, driver_name, date_trunc('week', timestamp) + INTERVAL 7 DAY AS effective_from
    FROM {{utc_readings}}
    WHERE timestamp IS NOT NULL
    ORDER BY timestamp DESC, driver_name DESC
), versions AS (
    SELECT * FROM loads
    QUALIFY coalesce(driver_name, 'NA') IS DISTINCT FROM
        lag(coalesce(driver_name, 'NA')) OVER (PARTITION BY driver_id ORDER BY effective_from)
)
SELECT row_number() OVER (ORDER BY effective_from, driver_id NULLS FIRST) AS surrogate_key, *,
    lead(effective_from) OVER in_order AS effective_to, lead(effective_from) OVER in_order IS NULL AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY driver_id ORDER BY effective_from)
