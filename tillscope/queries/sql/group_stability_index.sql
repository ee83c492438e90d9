-- uses: pair_deviations
SELECT customer_id, group_id, deviation / deviation_unit AS group_stability_index
FROM pair_deviations
