WITH totals (table_name, row_count, null_fields, text_chars, decimal_total) AS (
    SELECT 'personal_data', count(*), 0,
           sum(length(customer_name || customer_surname || customer_primary_email
                      || customer_primary_phone)), 0
    FROM personal_data
    UNION ALL
    SELECT 'cards', count(*), 0, 0, 0 FROM cards
    UNION ALL
    SELECT 'groups_sku', count(*), 0, sum(length(group_name)), 0 FROM groups_sku
    UNION ALL
    SELECT 'sku', count(*), count(*) - count(group_id), sum(length(sku_name)), 0 FROM sku
    UNION ALL
    SELECT 'stores', count(*), 2 * count(*) - count(transaction_store_id) - count(sku_id), 0,
           sum(sku_purchase_price) + sum(sku_retail_price)
    FROM stores
    UNION ALL
    SELECT 'checks', count(*), 0, 0,
           sum(sku_amount) + sum(sku_summ) + sum(sku_summ_paid) + sum(sku_discount)
    FROM checks
    UNION ALL
    SELECT 'card_transactions', count(*), 0, 0, sum(transaction_summ) FROM card_transactions
    UNION ALL
    SELECT 'date_of_analysis_formation', count(*), count(*) - count(analysis_formation), 0, 0
    FROM date_of_analysis_formation
)
SELECT table_name, unnest(['tsv', 'csv']) AS extension, row_count, null_fields,
       coalesce(text_chars, 0)::BIGINT AS text_chars,
       coalesce(decimal_total, 0)::DECIMAL(28, 4) AS decimal_total
FROM totals
