-- uses: sound_fields
SELECT line_id, first_id AS customer_id, field AS bad_value
FROM sound_fields
WHERE column_name = 'customer_primary_phone' AND NOT regexp_full_match(field, '\+7[0-9]{10}')
