-- The fields of the well-formed lines, with the keys and foreign keys among them marked.
-- uses: line_fields
SELECT *,
       first(id) OVER (PARTITION BY line_id ORDER BY position) AS first_id,
       position = 1 AND table_name NOT IN ('stores', 'checks', 'date_of_analysis_formation')
           AS is_key,
       CASE WHEN position = 1 THEN NULL
            WHEN column_name = 'customer_id' THEN 'personal_data'
            WHEN column_name = 'customer_card_id' THEN 'cards'
            WHEN column_name = 'group_id' THEN 'groups_sku'
            WHEN column_name = 'sku_id' THEN 'sku' END AS parent_table
FROM line_fields
WHERE line_id NOT IN (SELECT line_id FROM line_fields WHERE unreadable)
