-- uses: visit_goals
SELECT customer_id, TIMESTAMP '2022-08-16' AS start_date, TIMESTAMP '2022-08-18' AS end_date,
       (usual_visits + 6)::INT AS required_transactions_count, group_name, offer_discount_depth
FROM visit_goals
WHERE campaign_days = 2
