-- uses: customer_standings
SELECT customer_id, customer_primary_store AS latest_store, last_purchase
FROM customer_standings
WHERE scope = 'all'
