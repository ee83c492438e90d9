-- uses: past_margins
SELECT customer_id AS result_customer_id, group_id AS result_group_id, sum(margin) AS group_margin
FROM past_margins
WHERE date_diff('day', transaction_datetime, (SELECT as_of FROM analysis_time)) <= 365
GROUP BY ALL
