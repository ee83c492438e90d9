-- uses: offer_reward, check_target_by_quantity
SELECT customer_id, group_name, required_check_measure, offer_discount_depth
FROM offer_reward
JOIN check_target_by_quantity USING (customer_id)
