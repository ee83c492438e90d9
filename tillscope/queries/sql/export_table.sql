SELECT transaction_id,
       concat_ws(chr(9), transaction_id, customer_card_id, transaction_summ, transaction_datetime,
                 transaction_store_id) AS text_line
FROM card_transactions
