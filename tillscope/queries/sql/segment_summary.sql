-- uses: customers_view, past_margins
SELECT customer_primary_store, customer_segment, count(*) AS customers,
       customers / sum(customers) OVER (PARTITION BY customer_primary_store) AS store_share,
       avg(customer_average_check) AS mean_check,
       sum(paid)::DECIMAL(28, 4) AS revenue, sum(earned) AS margin
FROM customers_view
JOIN (
    SELECT customer_id, sum(group_summ_paid) AS paid, sum(margin) AS earned
    FROM past_margins
    GROUP BY ALL
) USING (customer_id)
GROUP BY customer_primary_store, customer_segment
