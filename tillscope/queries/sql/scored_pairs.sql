-- The pairs that have every score.
-- uses: pair_spans, pair_deviations, pair_discounts, group_affinity_index
SELECT * REPLACE (
    coalesce(least_discount, 0) AS least_discount,
    coalesce(cross_sell_depth, 0) AS cross_sell_depth
)
FROM pair_spans
JOIN pair_deviations USING (customer_id, group_id)
JOIN group_affinity_index USING (customer_id, group_id)
LEFT JOIN pair_discounts USING (customer_id, group_id)
WHERE discounted_lines > 0 AND has_past
