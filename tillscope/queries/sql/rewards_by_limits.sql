-- The rewards under each combination of limits.
-- uses: candidates_by_limits
SELECT * EXCLUDE (group_affinity_index)
FROM candidates_by_limits
QUALIFY rank() OVER (PARTITION BY limits, customer_id ORDER BY group_affinity_index DESC) = 1
