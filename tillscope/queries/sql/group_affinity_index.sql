-- uses: pair_spans, purchase_history
WITH counted AS (
    SELECT *,
           (SELECT count(*) FROM purchase_history h
            WHERE h.customer_id = s.customer_id
              AND h.transaction_datetime BETWEEN s.first_at AND s.last_at) AS window_rows
    FROM pair_spans s
    WHERE has_regular_line
)
SELECT customer_id, group_id, window_rows, purchases / window_rows AS group_affinity_index
FROM counted
