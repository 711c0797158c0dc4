WITH responses AS (
    SELECT *, TRY_CAST(body AS JSON) AS parsed
    FROM (
        SELECT 'listing' AS endpoint, fetched_at, body FROM form_listings
        UNION ALL SELECT 'detail', fetched_at, body FROM form_details
        UNION ALL SELECT 'search', fetched_at, body FROM form_search_pages
    )
)
SELECT endpoint, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS fetch_date,
    CASE
        WHEN body IS NULL THEN 'call_failed'
        WHEN parsed IS NULL THEN 'not_json'
        WHEN endpoint = 'listing' AND json_type(parsed, '$.myforms') = 'ARRAY'
            OR endpoint = 'detail' AND json_type(parsed, '$.myform.decode_template') <> 'NULL'
            OR endpoint = 'search' AND 'ARRAY' IN (json_type(parsed), json_type(parsed, '$.data')) THEN 'usable'
        ELSE 'unexpected_shape'
    END AS outcome,
    count(*) AS responses
FROM responses
GROUP BY ALL
