-- uses: customers_view
WITH members AS (
    SELECT customer_id, customer_segment,
           count(*) OVER (PARTITION BY customer_segment) / count(*) OVER () AS segment_share
    FROM customers_view
), counted AS (
    SELECT customer_segment, segment_share, sku_id, count(DISTINCT customer_id) AS buyers
    FROM sales_lines
    JOIN members USING (customer_id)
    WHERE sku_amount > 0 AND transaction_datetime <= analysis_formation
    GROUP BY ALL
)
SELECT customer_segment,
       (row_number() OVER (PARTITION BY customer_segment ORDER BY buyers DESC, sku_id))::INT
           AS sku_rank,
       sku_id, buyers, buyers / sum(buyers) OVER (PARTITION BY sku_id) / segment_share AS lift
FROM counted
QUALIFY sku_rank <= 10
