-- uses: customer_receipts
SELECT customer_id, count(*) AS receipts, sum(transaction_summ)::DECIMAL(28, 4) AS spend,
       avg(transaction_summ)::DOUBLE AS average_check,
       min(transaction_datetime) AS first_purchase, max(transaction_datetime) AS last_purchase,
       first(transaction_store_id ORDER BY transaction_datetime DESC, transaction_store_id)
           AS latest_store
FROM customer_receipts
GROUP BY ALL
