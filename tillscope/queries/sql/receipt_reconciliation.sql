SELECT transaction_id,
       CASE WHEN count(sku_id) = 0 THEN 'no_lines'
            WHEN transaction_summ IS NULL THEN 'no_receipt'
            ELSE 'total_differs' END AS problem,
       transaction_summ, count(sku_id) AS line_count, sum(sku_summ)::DECIMAL(28, 4) AS lines_total
FROM card_transactions
FULL JOIN checks USING (transaction_id)
GROUP BY transaction_id, transaction_summ
HAVING transaction_summ IS DISTINCT FROM lines_total
