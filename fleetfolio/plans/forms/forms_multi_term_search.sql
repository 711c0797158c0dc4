SELECT term_id, id, CAST(count(*) AS INT) AS hits
FROM {{forms_field_table}} JOIN search_terms ON contains(value_text, term)
WHERE value_type = 'string' AND term <> ''
GROUP BY ALL
