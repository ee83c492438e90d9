-- uses: analysis_time, customer_receipts
SELECT r.customer_id, r.transaction_id, r.transaction_datetime, r.transaction_store_id,
       r.transaction_summ, g.group_id, g.group_name, l.sku_summ_paid, l.sku_summ, l.sku_discount,
       l.sku_id, s.sku_retail_price, s.sku_purchase_price, l.sku_amount,
       (SELECT as_of FROM analysis_time) AS analysis_formation
FROM checks l
JOIN customer_receipts r ON r.transaction_id = l.transaction_id
JOIN stores s ON s.sku_id = l.sku_id AND s.transaction_store_id = r.transaction_store_id
JOIN sku p ON p.sku_id = l.sku_id
JOIN groups_sku g ON g.group_id = p.group_id
WHERE r.customer_id IN (SELECT customer_id FROM personal_data)
  AND (SELECT as_of FROM analysis_time) IS NOT NULL
