-- uses: pair_spans
SELECT customer_id, group_id, idle_days * purchases / active_days AS group_churn_rate
FROM pair_spans
WHERE has_regular_line
