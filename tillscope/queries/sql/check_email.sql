-- uses: sound_fields
SELECT line_id, first_id AS customer_id, field AS bad_value
FROM sound_fields
WHERE column_name = 'customer_primary_email'
  AND NOT regexp_full_match(field, '[A-Za-z0-9._+%-]+@[A-Za-z0-9.-]+\.[A-Za-z]+')
