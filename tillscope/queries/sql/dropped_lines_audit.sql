-- uses: customer_receipts
WITH linked AS (
    SELECT l.*, r.customer_card_id,
           (SELECT count(*) FROM stores s
            WHERE s.sku_id = l.sku_id AND s.transaction_store_id = r.transaction_store_id)
               AS listings
    FROM checks l
    LEFT JOIN card_transactions r USING (transaction_id)
)
SELECT sku_id,
       CASE WHEN customer_card_id IS NULL THEN 'no_receipt'
            WHEN customer_card_id NOT IN (
                SELECT customer_card_id FROM cards JOIN personal_data USING (customer_id)
            ) THEN 'no_customer'
            WHEN sku_id NOT IN (SELECT sku_id FROM sku JOIN groups_sku USING (group_id))
                THEN 'no_group'
            WHEN listings = 0 THEN 'no_listing'
            WHEN listings > 1 THEN 'multiplied'
            ELSE 'kept' END AS outcome,
       count(*) AS line_count, sum(sku_summ_paid)::DECIMAL(28, 4) AS paid_total
FROM linked
GROUP BY ALL
