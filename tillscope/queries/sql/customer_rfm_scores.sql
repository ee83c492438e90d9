-- uses: analysis_time, customer_receipts
WITH totals AS (
    SELECT customer_id,
           min(epoch_us(as_of) - epoch_us(transaction_datetime)) // 86400000000 AS recency_days,
           count(*) AS receipts, sum(transaction_summ)::DECIMAL(28, 4) AS spend
    FROM customer_receipts
    JOIN analysis_time ON transaction_datetime <= as_of
    GROUP BY ALL
)
SELECT *,
       (5 - 5 * (row_number() OVER (ORDER BY recency_days, customer_id) - 1)
           // count(*) OVER ())::INT AS recency_score,
       (5 - 5 * (row_number() OVER (ORDER BY receipts DESC, customer_id) - 1)
           // count(*) OVER ())::INT AS frequency_score,
       (5 - 5 * (row_number() OVER (ORDER BY spend DESC, customer_id) - 1)
           // count(*) OVER ())::INT AS spend_score
FROM totals
