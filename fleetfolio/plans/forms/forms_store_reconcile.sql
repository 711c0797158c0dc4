WITH items AS (
    SELECT *, [
        coalesce(item ->> '$.type.S', item ->> '$.type.N'),
        coalesce(item ->> '$.status.S', item ->> '$.status.N'),
        coalesce(item ->> '$.account_name.S', item ->> '$.account_name.N')
    ] AS content
    FROM (SELECT *, TRY_CAST(attrs AS JSON) AS item FROM (FROM forms_by_id UNION ALL BY NAME FROM forms_by_code))
), by_id AS (
    SELECT coalesce(item ->> '$.code_synchronisations.S', item ->> '$.code_synchronisations.N') AS code,
        count(*) AS id_items, min(id) AS lowest_id, any_value(content) AS content
    FROM items
    WHERE id IS NOT NULL AND code IS NOT NULL
    GROUP BY code
), by_code AS (
    SELECT code_synchronisations AS code, coalesce(item ->> '$.id.S', item ->> '$.id.N') AS id_text, content
    FROM items
    WHERE id IS NULL
)
SELECT code AS code_synchronisations, coalesce(id_items, 0) AS id_items, lowest_id,
    CASE
        WHEN lowest_id IS NULL THEN 'only_by_code'
        WHEN id_items > 1 THEN 'ambiguous'
        WHEN by_code.content IS NULL THEN 'only_by_id'
        WHEN id_text IS DISTINCT FROM CAST(lowest_id AS VARCHAR) THEN 'id_differs'
        WHEN by_id.content IS DISTINCT FROM by_code.content THEN 'content_differs'
        ELSE 'agree'
    END AS status
FROM by_id FULL JOIN by_code USING (code)
