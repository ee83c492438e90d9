-- uses: latest_store, single_store_customers
SELECT customer_id, coalesce(s.customer_primary_store, l.latest_store) AS customer_primary_store
FROM latest_store l
LEFT JOIN single_store_customers s USING (customer_id)
