-- uses: complete_records, invalid_lines
WITH stored AS (
    SELECT customer_id,
           [customer_name, customer_surname, customer_primary_email, customer_primary_phone] AS was
    FROM personal_data
), changed AS (
    SELECT ids[1] AS customer_id, arg_max(texts[2:], line_id) AS becomes
    FROM complete_records
    WHERE table_name = 'personal_data' AND line_id NOT IN (SELECT line_id FROM invalid_lines)
    GROUP BY ALL
), merged AS (
    SELECT *, coalesce(becomes, was) AS texts FROM stored FULL JOIN changed USING (customer_id)
)
SELECT customer_id, texts[1] AS customer_name, texts[2] AS customer_surname,
       texts[3] AS customer_primary_email, texts[4] AS customer_primary_phone,
       CASE WHEN was IS NULL THEN 'inserted' WHEN was = texts THEN 'unchanged' ELSE 'updated' END
           AS outcome
FROM merged
