-- uses: stream_import_receipts, import_table, price_listing_upsert
WITH lines AS (
    SELECT * FROM (FROM checks UNION ALL SELECT * EXCLUDE (line_id) FROM import_table)
    JOIN (FROM card_transactions UNION ALL SELECT * EXCLUDE (line_id) FROM stream_import_receipts)
        USING (transaction_id)
), price_changes AS (
    SELECT ids[1] AS store, ids[2] AS product, amounts[3] AS cost, received_at, line_id
    FROM complete_records
    WHERE table_name = 'stores' AND ids[2] IN (SELECT sku_id FROM sku)
), costed AS (
    SELECT l.*, today.sku_purchase_price AS current_cost,
           coalesce(
               (SELECT first(cost ORDER BY received_at DESC, line_id DESC) FROM price_changes
                WHERE store = l.transaction_store_id AND product = l.sku_id
                  AND received_at <= l.transaction_datetime),
               (SELECT first(s.sku_purchase_price
                             ORDER BY s.sku_retail_price DESC, s.sku_purchase_price DESC)
                FROM stores s
                WHERE s.transaction_store_id = l.transaction_store_id AND s.sku_id = l.sku_id)
           ) AS historic_cost
    FROM lines l
    LEFT JOIN price_listing_upsert today USING (transaction_store_id, sku_id)
)
SELECT transaction_store_id, date_trunc('month', transaction_datetime)::DATE AS month_start,
       count(*) AS line_count, count(*) - count(historic_cost) AS unpriced_lines,
       coalesce(sum(sku_summ_paid - sku_amount::DECIMAL(19, 4) * historic_cost), 0)::DECIMAL(38, 8)
           AS historic_margin,
       coalesce(sum(sku_summ_paid - sku_amount::DECIMAL(19, 4) * current_cost)
                    FILTER (historic_cost IS NOT NULL), 0)::DECIMAL(38, 8) AS current_margin
FROM costed
GROUP BY ALL
