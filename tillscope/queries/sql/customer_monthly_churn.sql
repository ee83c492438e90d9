-- uses: sales_lines
WITH snapshots AS (
    SELECT customer_id, unnest(generate_series(
        date_trunc('month', min(transaction_datetime))::TIMESTAMP,
        max(analysis_formation),
        INTERVAL 1 MONTH
    )) AS moment
    FROM sales_lines
    GROUP BY customer_id
), totals AS (
    SELECT customer_id, moment::DATE AS snapshot_date, count(*) AS line_count,
           (epoch_us(moment) - epoch_us(max(transaction_datetime)))::HUGEINT AS idle,
           nullif(epoch_us(max(transaction_datetime)) - epoch_us(min(transaction_datetime)), 0)
               AS span
    FROM snapshots
    JOIN sales_lines USING (customer_id)
    WHERE transaction_datetime < moment
    GROUP BY customer_id, moment
)
SELECT customer_id, snapshot_date, line_count, idle / 86400000000 AS inactive_days,
       idle * line_count / span AS churn_rate,
       CASE WHEN idle * line_count <= 2 * span THEN 'Low'
            WHEN idle * line_count <= 5 * span THEN 'Medium'
            ELSE 'High' END AS churn_segment
FROM totals
