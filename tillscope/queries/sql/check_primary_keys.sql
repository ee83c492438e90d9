-- uses: delivered_keys
SELECT table_name, id AS key_value, count(*) - count(line_id) AS loaded_rows,
       count(line_id) AS incoming_lines, min(line_id) AS first_line_id
FROM delivered_keys
GROUP BY ALL
HAVING count(*) > 1
