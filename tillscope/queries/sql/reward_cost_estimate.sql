-- uses: offer_reward
WITH recent AS (
    SELECT * FROM sales_lines
    WHERE transaction_datetime > analysis_formation - INTERVAL 365 DAY
      AND transaction_datetime <= analysis_formation
)
SELECT group_name, offer_discount_depth, count(DISTINCT customer_id) AS customers,
       coalesce(sum(sku_summ), 0)::DECIMAL(28, 4) AS list_value,
       (list_value * offer_discount_depth * 0.01)::DECIMAL(38, 8) AS discount_cost,
       list_value - discount_cost
           - coalesce(sum(sku_amount::DECIMAL(19, 4) * sku_purchase_price), 0) AS margin_left
FROM offer_reward
LEFT JOIN recent USING (customer_id, group_name)
GROUP BY group_name, offer_discount_depth
