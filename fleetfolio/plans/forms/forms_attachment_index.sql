SELECT file_name, id, CAST(count(*) AS INT) AS mentions, count(*) OVER (PARTITION BY file_name) AS forms_sharing
FROM (
    SELECT id, unnest(regexp_extract_all(value_text, 'F_[0-9]+\.(pdf|jpg|png)')) AS file_name
    FROM {{forms_field_table}}
    WHERE value_type = 'string'
)
GROUP BY file_name, id
