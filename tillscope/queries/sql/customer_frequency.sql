-- uses: customer_standings
SELECT customer_id, customer_frequency FROM customer_standings WHERE scope = 'all'
