-- uses: customers_view
SELECT customer_id, customer_inactive_period FROM customers_view
