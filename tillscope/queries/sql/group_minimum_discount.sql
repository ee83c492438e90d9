-- uses: min_discount
SELECT * RENAME (group_min_discount AS group_minimum_discount) FROM min_discount
