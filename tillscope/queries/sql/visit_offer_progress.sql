-- uses: visit_goals
WITH goals AS (
    SELECT DISTINCT customer_id, (usual_visits + 1)::INT AS required_transactions_count
    FROM visit_goals
    WHERE campaign_days = 7
), made AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_datetime) AS nth
    FROM customer_receipts
    WHERE transaction_summ > 0
      AND transaction_datetime BETWEEN TIMESTAMP '2022-08-16' AND TIMESTAMP '2022-08-23'
)
SELECT customer_id, required_transactions_count, count(nth) AS receipts_made,
       min(transaction_datetime) FILTER (nth = required_transactions_count) AS met_at
FROM goals
LEFT JOIN made USING (customer_id)
GROUP BY ALL
