-- uses: candidates_by_limits
SELECT * EXCLUDE (limits) FROM candidates_by_limits WHERE limits = [4, 80, 50]
