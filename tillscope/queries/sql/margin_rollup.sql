-- uses: sales_lines
SELECT CASE grouping(month_start, transaction_store_id, group_id)
           WHEN 0 THEN 'group' WHEN 1 THEN 'store' WHEN 3 THEN 'month' ELSE 'total'
       END AS grain,
       month_start, transaction_store_id, group_id,
       sum(sku_summ_paid)::DECIMAL(28, 4) AS revenue,
       sum(sku_discount)::DECIMAL(28, 4) AS discount_total,
       revenue - sum(sku_amount::DECIMAL(19, 4) * sku_purchase_price) AS margin,
       count(DISTINCT transaction_id) AS receipts, count(DISTINCT customer_id) AS customers
FROM (SELECT *, date_trunc('month', transaction_datetime)::DATE AS month_start FROM sales_lines)
GROUP BY ROLLUP (month_start, transaction_store_id, group_id)
HAVING count(*) > 0
