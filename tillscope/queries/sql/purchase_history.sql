-- uses: sales_lines
SELECT l.customer_id, l.transaction_id, l.transaction_datetime, l.group_id,
       sum(l.sku_amount::DECIMAL(19, 4) * l.sku_purchase_price)::DECIMAL(38, 8) AS group_cost,
       sum(l.sku_summ)::DECIMAL(28, 4) AS group_summ,
       sum(l.sku_summ_paid)::DECIMAL(28, 4) AS group_summ_paid
FROM sales_lines l
GROUP BY ALL
