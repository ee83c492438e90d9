-- uses: scored_pairs
SELECT customer_id, group_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY group_id))::INT AS group_position,
       try_cast(cross_sell_depth AS INT) AS offer_discount_depth
FROM scored_pairs
QUALIFY group_position <= 3
    AND idle_days * purchases <= 2 * active_days
    AND 10 * deviation <= 7 * deviation_unit
