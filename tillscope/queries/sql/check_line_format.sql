-- uses: line_fields
SELECT line_id, table_name,
       if(table_name IN (SELECT table_name FROM table_columns), 'field_count', 'unknown_table')
           AS reason,
       NULL AS column_name
FROM import_lines
WHERE line_id NOT IN (SELECT line_id FROM line_fields)
UNION ALL
SELECT line_id, table_name, 'bad_value', arg_min(column_name, position)
FROM line_fields
WHERE unreadable
GROUP BY line_id, table_name
