WITH receipts AS (
    SELECT * FROM {database}.card_transactions
    JOIN {database}.cards USING (customer_card_id)
    LEFT SEMI JOIN {database}.personal_data USING (customer_id)
), listings AS (
    SELECT * FROM {database}.stores
    JOIN {database}.sku USING (sku_id)
    JOIN {database}.groups_sku USING (group_id)
), lines AS (
    -- Passing whole rows through a generator makes every view join the same columns, so a query on
    -- several views can reuse those shuffles. Filters on ids, times and names still reach the tables.
    SELECT customer_id, transaction_id, transaction_datetime, transaction_store_id,
           line.transaction_summ, group_id, group_name, line.sku_summ_paid, line.sku_summ,
           line.sku_discount, sku_id, sku_retail_price, line.sku_purchase_price, line.sku_amount,
           (SELECT max(analysis_formation) FROM {database}.date_of_analysis_formation)
               AS analysis_formation
    FROM {database}.checks
    JOIN receipts USING (transaction_id)
    JOIN listings USING (transaction_store_id, sku_id)
    LATERAL VIEW inline(array(struct(
        customer_id AS buyer, transaction_id AS receipt, transaction_datetime AS moment,
        transaction_store_id AS store, group_id AS product_group, transaction_summ, sku_summ_paid,
        sku_summ, sku_discount, sku_purchase_price, sku_amount
    ))) line
)
SELECT * FROM lines WHERE analysis_formation IS NOT NULL
