SELECT sku_id, group_id, count(transaction_store_id) AS listings,
       listings / nullif(sum(listings) OVER (PARTITION BY group_id), 0) AS sku_share_group
FROM sku
JOIN stores USING (sku_id)
WHERE group_id IS NOT NULL
GROUP BY sku_id, group_id
