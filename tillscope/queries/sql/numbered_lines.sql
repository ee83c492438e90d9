-- Each customer's sales lines, numbered from the newest.
-- uses: sales_lines
SELECT *, row_number() OVER (
    PARTITION BY customer_id ORDER BY transaction_datetime DESC, transaction_id DESC
) AS line_number
FROM sales_lines
