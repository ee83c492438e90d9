-- uses: customer_standings
SELECT customer_id, customer_average_check_segment FROM customer_standings WHERE scope = 'all'
