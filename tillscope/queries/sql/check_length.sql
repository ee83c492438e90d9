-- uses: sound_fields
SELECT line_id, table_name, column_name, length(field)::INT AS char_count
FROM sound_fields
WHERE kind = 's' AND length(field) > 255
