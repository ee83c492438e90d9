-- uses: recent_stores
SELECT customer_id, transaction_store_id AS customer_primary_store
FROM recent_stores
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
