-- uses: customer_standings
SELECT customer_id, customer_average_check FROM customer_standings WHERE scope = 'all'
