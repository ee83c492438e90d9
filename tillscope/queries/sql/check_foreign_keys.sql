-- uses: delivered_keys
SELECT line_id, table_name, column_name, id AS missing_id
FROM sound_fields f
WHERE parent_table IS NOT NULL AND id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM delivered_keys k WHERE k.table_name = f.parent_table AND k.id = f.id
)
