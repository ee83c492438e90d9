-- One row per field of the lines that have the right number, read as its column's type.
-- uses: table_columns, split_lines
WITH bound AS (
    SELECT line_id, file_id, received_at, table_name, position, column_name, kind,
           nullif(texts[position], '\N') AS field
    FROM split_lines
    JOIN table_columns USING (table_name)
    WHERE len(texts) = width
), typed AS (
    SELECT *,
           if(kind = 'i' AND regexp_full_match(field, '-?[0-9]+'),
              try_cast(field AS BIGINT), NULL) AS id,
           if(kind = 'd' AND regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?'),
              try_cast(round(try_cast(
                  regexp_extract(field, '-?[0-9]+(\.[0-9]{1,5})?') AS DECIMAL(38, 5)
              ), 4) AS DECIMAL(18, 4)), NULL) AS amount,
           if(kind = 't' AND NOT regexp_matches(field, '^0000-|\.0000 ') AND regexp_full_match(
                  field,
                  '([0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}) '
                  || '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?'
              ),
              try_cast(regexp_replace(field, '^([0-9]+)\.([0-9]+)\.([0-9]+)', '\3-\2-\1')
                       AS TIMESTAMP), NULL) AS moment
    FROM bound
)
SELECT *,
       kind <> 's' AND field IS NOT NULL AND id IS NULL AND amount IS NULL AND moment IS NULL
           AS unreadable
FROM typed
