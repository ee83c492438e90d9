-- uses: complete_records
SELECT ids[1] AS transaction_id, ids[2] AS customer_card_id, amounts[3] AS transaction_summ,
       moment AS transaction_datetime, ids[5] AS transaction_store_id, line_id
FROM complete_records
WHERE table_name = 'card_transactions'
  AND ids[1] NOT IN (SELECT transaction_id FROM card_transactions)
QUALIFY line_id = min(line_id) OVER (PARTITION BY ids[1])
