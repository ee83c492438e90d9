-- uses: stream_import_receipts
SELECT transaction_store_id, transaction_datetime::DATE AS purchase_date, count(*) AS receipts,
       sum(transaction_summ)::DECIMAL(28, 4) AS takings,
       count(*) FILTER (received_at > transaction_datetime + INTERVAL 48 HOUR) AS late_receipts
FROM stream_import_receipts
JOIN import_lines USING (line_id)
GROUP BY ALL
