-- uses: pair_spans
SELECT customer_id, group_id, discounted_lines / purchases AS group_discount_share
FROM pair_spans
WHERE discounted_lines > 0
