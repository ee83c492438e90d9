-- The primary keys in the tables and on well-formed lines.
-- uses: stored_keys, sound_fields
SELECT table_name, id, line_id FROM sound_fields WHERE is_key AND id IS NOT NULL
UNION ALL
SELECT table_name, id, NULL FROM stored_keys
