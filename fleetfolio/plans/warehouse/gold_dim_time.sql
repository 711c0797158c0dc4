SELECT
    timestamp,
    CAST(timestamp AS DATE) AS date,
    CAST(hour(timestamp) AS INT) AS hour,
    CAST(minute(timestamp) AS INT) AS minute,
    CAST(second(timestamp) AS INT) AS second,
    dayname(timestamp) AS day_of_week,
    CAST(month(timestamp) AS INT) AS month,
    CAST(year(timestamp) AS INT) AS year,
    coalesce(isodow(timestamp) >= 6, false) AS is_weekend,
    coalesce(epoch_us(timestamp), -4611686018427387904) AS surrogate_key
FROM (SELECT DISTINCT timestamp FROM {{utc_readings}})
