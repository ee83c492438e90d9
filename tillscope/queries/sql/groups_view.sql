-- uses: scored_pairs, past_margins, group_average_discount
SELECT customer_id, group_id, group_affinity_index,
       idle_days * purchases / active_days AS group_churn_rate,
       deviation / deviation_unit AS group_stability_index,
       group_margin,
       discounted_lines / purchases AS group_discount_share,
       least_discount AS group_minimum_discount,
       paid.group_average_discount
FROM scored_pairs
JOIN group_average_discount paid USING (customer_id, group_id)
JOIN (
    SELECT customer_id, group_id, sum(margin) AS group_margin FROM past_margins GROUP BY ALL
) USING (customer_id, group_id)
