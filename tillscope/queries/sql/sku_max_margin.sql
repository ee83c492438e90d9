SELECT sku_id, max(sku_retail_price::DECIMAL(28, 4) - sku_purchase_price)::DECIMAL(28, 4)
           AS sku_max_margin
FROM stores
WHERE sku_id IN (SELECT sku_id FROM sku)
GROUP BY ALL
