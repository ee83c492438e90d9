-- uses: customer_receipts
SELECT r.transaction_id, r.customer_id, count(p.transaction_id) AS prior_receipts,
       coalesce(sum(p.transaction_summ), 0)::DECIMAL(28, 4) AS prior_spend,
       if(prior_spend > 0, r.transaction_summ::DOUBLE * prior_receipts / prior_spend::DOUBLE, NULL)
           AS check_ratio
FROM customer_receipts r
LEFT JOIN customer_receipts p
  ON p.customer_id = r.customer_id
 AND p.transaction_datetime >= r.transaction_datetime - INTERVAL 90 DAY
 AND p.transaction_datetime < r.transaction_datetime
GROUP BY r.transaction_id, r.customer_id, r.transaction_summ
