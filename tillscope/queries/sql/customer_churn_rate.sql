-- uses: customers_view
SELECT customer_id, customer_churn_rate FROM customers_view
