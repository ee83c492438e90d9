-- uses: pair_spans, pair_discounts
SELECT customer_id, group_id, coalesce(least_discount, 0) AS group_min_discount
FROM pair_spans
LEFT JOIN pair_discounts USING (customer_id, group_id)
WHERE has_regular_line
