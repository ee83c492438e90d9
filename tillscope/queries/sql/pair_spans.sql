-- When each customer bought each group. Days are complete 24-hour days.
-- uses: sales_lines
SELECT customer_id, group_id,
       min(transaction_datetime) AS first_at,
       max(transaction_datetime) AS last_at,
       count(DISTINCT transaction_id) AS purchases,
       (epoch_us(last_at) - epoch_us(first_at)) // 86400000000 + 1 AS active_days,
       (epoch_us(max(analysis_formation)) - epoch_us(last_at)) // 86400000000 AS idle_days,
       count(*) FILTER (sku_discount > 0) AS discounted_lines,
       bool_or(sku_discount >= 0) AS has_regular_line,
       bool_or(transaction_datetime <= analysis_formation) AS has_past
FROM sales_lines
GROUP BY customer_id, group_id
