SELECT customer_id, group_id,
       min(transaction_datetime) AS first_group_purchase_date,
       max(transaction_datetime) AS last_group_purchase_date,
       count(DISTINCT transaction_id) AS group_purchase,
       (extract(DAY FROM max(transaction_datetime) - min(transaction_datetime)) + 1)
           / count(DISTINCT transaction_id) AS group_frequency,
       coalesce(min(if(sku_discount > 0, try_divide(double(sku_discount), sku_summ), NULL)), 0)
           AS group_min_discount
FROM {database}.sales_lines
GROUP BY customer_id, group_id
HAVING max(sku_discount) >= 0
