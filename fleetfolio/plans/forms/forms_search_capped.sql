SELECT id, segment, CAST(row_number() OVER (PARTITION BY segment ORDER BY id) AS INT) AS match_rank
FROM (
    SELECT DISTINCT id, CAST(id & 7 AS INT) AS segment
    FROM {{forms_field_table}}
    WHERE section_pos = -1 AND value_type = 'string' AND contains(value_text, '.pdf')
)
QUALIFY match_rank <= 20000
