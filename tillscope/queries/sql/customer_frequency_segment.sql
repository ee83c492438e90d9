-- uses: customer_standings
SELECT customer_id, customer_frequency_segment FROM customer_standings WHERE scope = 'all'
