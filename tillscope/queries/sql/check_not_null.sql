-- uses: sound_fields
SELECT line_id, table_name, column_name
FROM sound_fields
WHERE field IS NULL AND table_name || '.' || column_name NOT IN (
    'sku.group_id', 'stores.transaction_store_id', 'stores.sku_id',
    'date_of_analysis_formation.analysis_formation'
)
