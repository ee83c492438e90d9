-- uses: rewards_by_limits
SELECT churn_limit, discount_share_limit, margin_share,
       count(DISTINCT customer_id) AS customers, count(customer_id) AS reward_rows,
       avg(offer_discount_depth) AS mean_depth
FROM reward_limits
LEFT JOIN rewards_by_limits ON limits = [churn_limit, discount_share_limit, margin_share]
GROUP BY ALL
