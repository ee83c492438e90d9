-- uses: pair_spans
SELECT customer_id, group_id,
       first_at AS first_group_purchase_date, last_at AS last_group_purchase_date,
       purchases AS group_purchase, active_days / purchases AS group_frequency
FROM pair_spans
