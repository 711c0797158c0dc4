WITH elements AS (
    SELECT id, unnest(range(len(list))) AS element_pos, unnest(list) AS element
    FROM (SELECT id, json_extract(TRY_CAST(attrs AS JSON), '$.decode_template.L[*]') AS list FROM forms_by_id)
), fields AS (
    SELECT id, element_pos, -1 AS section_pos, element FROM elements
    UNION ALL
    SELECT id, element_pos, unnest(range(len(list))), unnest(list)
    FROM (SELECT id, element_pos, json_extract(element, '$.M.sections.L[*]') AS list FROM elements)
)
SELECT id, CAST(element_pos AS INT) AS element_pos, CAST(section_pos AS INT) AS section_pos,
    element ->> '$.M.label.S' AS label,
    CASE json_keys(value)[1]
        WHEN 'S' THEN 'string' WHEN 'N' THEN 'number' WHEN 'BOOL' THEN 'boolean'
        WHEN 'NULL' THEN 'null' WHEN 'L' THEN 'array' WHEN 'M' THEN 'object'
    END AS value_type,
    coalesce(value ->> 'S', value ->> 'N', value ->> 'BOOL') AS value_text
FROM (SELECT *, element -> '$.M.field_value' AS value FROM fields)
WHERE value IS NOT NULL
