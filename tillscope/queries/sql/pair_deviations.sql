-- Stability as a fraction of integers.
-- uses: pair_spans, purchase_intervals
SELECT customer_id, group_id,
       sum(abs(interval_days * purchases - active_days)) AS deviation,
       sum(active_days) AS deviation_unit
FROM purchase_intervals
JOIN pair_spans USING (customer_id, group_id)
WHERE has_regular_line
GROUP BY ALL
