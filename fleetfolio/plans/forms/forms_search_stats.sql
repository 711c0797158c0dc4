WITH items AS (
    SELECT id, json_type(TRY_CAST(attrs AS JSON), '$.decode_template.L') = 'ARRAY' AS is_searchable, id IN (
        SELECT id FROM {{forms_field_table}}
        WHERE section_pos = -1 AND value_type = 'string' AND contains(value_text, 'F_20473.pdf')
    ) AS is_match
    FROM forms_by_id
)
SELECT CAST(segment AS INT) AS segment, count(id) AS scanned,
    count(*) FILTER (is_searchable) AS searchable, count(*) FILTER (is_match) AS matched
FROM range(-1, 8) segments(segment) LEFT JOIN (SELECT *, unnest([id & 7, -1]) AS segment FROM items) USING (segment)
GROUP BY 1
