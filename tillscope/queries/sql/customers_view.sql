-- uses: customer_standings
SELECT * EXCLUDE (scope, last_purchase)
FROM customer_standings
WHERE scope = 'all' AND customer_inactive_period IS NOT NULL
