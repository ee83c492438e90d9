-- uses: rewards_by_limits, period_check_totals, numbered_lines
WITH targets AS (
    SELECT call_name, [1, 100, 100] AS limits, customer_id,
           total::DOUBLE / lines AS required_check_measure
    FROM period_check_totals
    WHERE call_name <> 'standard'
    UNION ALL
    SELECT 'no_count', [1, 100, 100], customer_id, avg(transaction_summ)::DOUBLE
    FROM numbered_lines
    WHERE line_number < (SELECT max(line_number) FROM numbered_lines)
    GROUP BY customer_id
    UNION ALL
    SELECT 'latest', [4, 100, 100], customer_id, 1.3 * transaction_summ::DOUBLE
    FROM numbered_lines
    WHERE line_number = 1
)
SELECT call_name, customer_id, group_name, required_check_measure, offer_discount_depth
FROM targets
JOIN rewards_by_limits USING (limits, customer_id)
