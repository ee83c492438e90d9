-- The well-formed lines without a null field, with their values by position.
-- uses: sound_fields
SELECT line_id, file_id, received_at, table_name,
       list(field ORDER BY position) AS texts, list(id ORDER BY position) AS ids,
       list(amount ORDER BY position) AS amounts, max(moment) AS moment
FROM sound_fields
GROUP BY ALL
HAVING count(field) = count(*)
