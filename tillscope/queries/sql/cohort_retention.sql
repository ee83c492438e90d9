-- uses: analysis_time, customer_receipts
WITH dated AS (
    SELECT customer_id, transaction_summ, as_of,
           date_trunc('month', min(transaction_datetime) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month,
           date_diff('month', cohort_month, transaction_datetime::DATE)::INT AS months_since
    FROM customer_receipts
    JOIN analysis_time ON transaction_datetime <= as_of
    WHERE transaction_summ > 0
), calendar AS (
    SELECT cohort_month,
           unnest(generate_series(0, date_diff('month', cohort_month, max(as_of)::DATE)))::INT
               AS months_since,
           count(DISTINCT customer_id) AS cohort_size
    FROM dated
    GROUP BY cohort_month
)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
       coalesce(sum(transaction_summ), 0)::DECIMAL(28, 4) AS spend,
       active_customers / cohort_size AS retention
FROM calendar
LEFT JOIN dated USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
