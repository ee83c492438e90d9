-- The reward candidates under each combination of limits.
-- uses: scored_pairs, reward_limits
SELECT DISTINCT [churn_limit, discount_share_limit, margin_share] AS limits,
       customer_id, group_name, group_affinity_index, reward_depth::INT AS offer_discount_depth
FROM scored_pairs
JOIN reward_limits
  ON idle_days * purchases < churn_limit * active_days
 AND 100 * discounted_lines < discount_share_limit * purchases
JOIN (
    SELECT DISTINCT customer_id, group_id, group_name,
           (sku_retail_price::DECIMAL(28, 4) * 10000)::HUGEINT AS retail,
           (sku_purchase_price::DECIMAL(28, 4) * 10000)::HUGEINT AS cost
    FROM sales_lines
) USING (customer_id, group_id)
WHERE reward_depth > 0
  AND reward_depth * abs(retail) < sign(retail) * (retail - cost) * margin_share
