SELECT 'code' AS store, code_synchronisations AS item_key, attrs
FROM forms_by_code
ANTI JOIN (FROM form_requests WHERE store = 'code' AND op = 'delete') r ON code_synchronisations = r.item_key
UNION ALL
SELECT 'id', CAST(id AS VARCHAR), attrs
FROM forms_by_id
ANTI JOIN (FROM form_requests WHERE store = 'id' AND op = 'delete') r
    ON id = TRY_CAST(regexp_extract(r.item_key, '^[0-9]+$') AS BIGINT)
