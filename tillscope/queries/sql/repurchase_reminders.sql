-- uses: sales_lines
WITH dates AS (
    SELECT DISTINCT customer_id, group_id, transaction_datetime::DATE AS bought_on
    FROM sales_lines
    WHERE sku_amount > 0 AND transaction_datetime <= analysis_formation
), gaps AS (
    SELECT *, date_diff('day', lag(bought_on) OVER in_order, bought_on) AS gap
    FROM dates
    WINDOW in_order AS (PARTITION BY customer_id, group_id ORDER BY bought_on)
)
SELECT customer_id, group_id, max(bought_on) AS last_purchase_date,
       quantile_disc(gap, 0.5)::INT AS median_gap_days,
       last_purchase_date + median_gap_days AS due_date
FROM gaps
GROUP BY customer_id, group_id
HAVING count(*) >= 4
   AND abs(date_diff('day', due_date, (SELECT as_of::DATE FROM analysis_time))) <= 7
