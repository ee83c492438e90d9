-- uses: offer_reward, period_check_totals
SELECT customer_id, 1.3 * total::DOUBLE / lines AS required_check_measure, count(*) AS hits,
       first(transaction_id ORDER BY transaction_datetime, transaction_id) AS first_transaction_id,
       min(transaction_datetime) AS first_hit_at
FROM customer_receipts
JOIN period_check_totals USING (customer_id)
WHERE call_name = 'standard' AND customer_id IN (SELECT customer_id FROM offer_reward)
  AND transaction_datetime > (SELECT as_of FROM analysis_time)
  AND transaction_summ > 0 AND 10 * transaction_summ::DECIMAL(28, 4) * lines >= 13 * total
GROUP BY ALL
