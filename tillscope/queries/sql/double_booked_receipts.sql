WITH contents AS (
    SELECT transaction_id,
           list_sort(list((sku_id, sku_amount, sku_summ, sku_summ_paid, sku_discount))) AS lines
    FROM checks
    GROUP BY ALL
)
SELECT transaction_id,
       min(transaction_id) OVER (
           PARTITION BY customer_card_id, transaction_store_id, transaction_datetime,
                        transaction_summ, lines
       ) AS original_transaction_id,
       coalesce(len(lines), 0) AS line_count
FROM card_transactions
LEFT JOIN contents USING (transaction_id)
QUALIFY transaction_id > original_transaction_id
