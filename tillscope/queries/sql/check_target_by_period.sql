-- uses: sales_lines
SELECT customer_id, 1.3 * avg(transaction_summ)::DOUBLE AS required_check_measure
FROM sales_lines
WHERE transaction_datetime BETWEEN TIMESTAMP '2022-01-01' AND TIMESTAMP '2022-09-01'
GROUP BY ALL
