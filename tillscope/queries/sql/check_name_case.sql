-- uses: sound_fields
SELECT DISTINCT line_id, first_id AS customer_id, column_name, field AS bad_value
FROM (
    SELECT *, unnest(regexp_extract_all(field, '[\p{L}\p{Nd}]+')) AS word
    FROM sound_fields
    WHERE column_name IN ('customer_name', 'customer_surname')
)
WHERE regexp_matches(word, '^\p{Ll}|.\p{Lu}')
