-- uses: customer_receipts
WITH marked AS (
    SELECT *, transaction_datetime > lag(transaction_datetime) OVER in_order + INTERVAL 30 MINUTE
                  AS after_pause
    FROM customer_receipts
    WINDOW in_order AS (
        PARTITION BY customer_id, transaction_store_id ORDER BY transaction_datetime
    )
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER in_order AS visit
    FROM marked
    WINDOW in_order AS (
        PARTITION BY customer_id, transaction_store_id ORDER BY transaction_datetime
    )
)
SELECT customer_id, transaction_store_id, min(transaction_datetime) AS visit_start,
       max(transaction_datetime) AS visit_end, count(*) AS receipts,
       sum(transaction_summ)::DECIMAL(28, 4) AS spend
FROM numbered
GROUP BY customer_id, transaction_store_id, visit
