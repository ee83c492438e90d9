-- uses: sales_lines
SELECT *,
       (epoch_us(lead(transaction_datetime) OVER in_order) - epoch_us(transaction_datetime))
           // 86400000000 AS interval_days
FROM (SELECT DISTINCT customer_id, group_id, transaction_datetime FROM sales_lines)
WINDOW in_order AS (PARTITION BY customer_id, group_id ORDER BY transaction_datetime)
QUALIFY interval_days IS NOT NULL
