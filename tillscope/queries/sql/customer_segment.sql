-- uses: customers_view
SELECT customer_id, customer_segment FROM customers_view
