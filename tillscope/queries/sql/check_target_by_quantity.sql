-- uses: numbered_lines
SELECT customer_id, 1.3 * avg(transaction_summ)::DOUBLE AS required_check_measure
FROM numbered_lines
WHERE line_number < 80
GROUP BY ALL
