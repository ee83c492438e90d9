-- uses: rewards_by_limits
SELECT * EXCLUDE (limits) FROM rewards_by_limits WHERE limits = [4, 80, 50]
