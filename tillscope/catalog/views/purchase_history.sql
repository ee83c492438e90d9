SELECT customer_id, transaction_id, transaction_datetime, group_id,
       sum(sku_amount * sku_purchase_price) AS group_cost,
       sum(sku_summ) AS group_summ,
       sum(sku_summ_paid) AS group_summ_paid
FROM {database}.sales_lines
GROUP BY ALL
