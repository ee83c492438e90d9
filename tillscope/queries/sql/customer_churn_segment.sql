-- uses: customers_view
SELECT customer_id, customer_churn_segment FROM customers_view
