-- uses: offer_reward, period_check_totals
SELECT customer_id, group_name, 1.3 * total::DOUBLE / lines AS required_check_measure,
       offer_discount_depth
FROM offer_reward
JOIN period_check_totals USING (customer_id)
WHERE call_name = 'standard'
