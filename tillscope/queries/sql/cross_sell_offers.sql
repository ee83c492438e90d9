-- uses: cross_sell_groups, sku_group_share, sku_max_margin
WITH products AS (
    SELECT sku_id, group_id, sku_name, m.sku_max_margin AS best_margin
    FROM sku_group_share
    JOIN sku USING (sku_id, group_id)
    JOIN sku_max_margin m USING (sku_id)
    QUALIFY 100 * listings <= 80 * sum(listings) OVER (PARTITION BY group_id)
        AND sku_share_group IS NOT NULL
)
SELECT customer_id, sku_name, offer_discount_depth
FROM cross_sell_groups g
JOIN products p USING (group_id)
WHERE group_position <= 1 AND EXISTS (
    SELECT 1 FROM stores s
    WHERE s.sku_id = p.sku_id AND s.sku_retail_price <> 0
      AND (s.sku_retail_price::DECIMAL(24, 4) - s.sku_purchase_price) * sign(s.sku_retail_price)
          <= g.offer_discount_depth * abs(s.sku_retail_price)::DECIMAL(24, 4)
)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY group_position, best_margin DESC, sku_id
) = 1
