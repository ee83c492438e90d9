-- uses: past_margins
SELECT customer_id AS result_customer_id, group_id AS result_group_id, sum(margin) AS group_margin
FROM (
    SELECT * FROM past_margins
    ORDER BY transaction_datetime DESC, transaction_id DESC, group_id
    LIMIT 1000
)
GROUP BY ALL
