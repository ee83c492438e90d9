-- uses: sales_lines
SELECT customer_id, transaction_store_id, count(*) AS count_of_stores
FROM (
    SELECT * FROM sales_lines
    QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY transaction_datetime DESC) <= 3
)
GROUP BY ALL
