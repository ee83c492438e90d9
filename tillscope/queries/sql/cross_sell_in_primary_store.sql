-- uses: cross_sell_groups, customers_view
SELECT customer_id, group_id, transaction_store_id, sku_id,
       (sku_retail_price::DECIMAL(28, 4) - sku_purchase_price)::DECIMAL(28, 4) AS unit_margin,
       offer_discount_depth
FROM cross_sell_groups
JOIN customers_view USING (customer_id)
JOIN sku USING (group_id)
JOIN stores USING (sku_id)
WHERE transaction_store_id = customer_primary_store
  AND offer_discount_depth > 0 AND sku_retail_price > 0
  AND 100 * unit_margin >= offer_discount_depth * sku_retail_price::DECIMAL(28, 4)
QUALIFY row_number() OVER (PARTITION BY customer_id, group_id ORDER BY unit_margin DESC, sku_id) = 1
