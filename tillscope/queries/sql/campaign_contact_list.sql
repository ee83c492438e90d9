-- uses: all_offers
WITH cheapest AS (
    SELECT * FROM all_offers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, offer_type ORDER BY offer_discount_depth, subject
    ) = 1
)
SELECT customer_id, customer_primary_email, customer_primary_phone,
       max(subject) FILTER (offer_type = 'check') AS check_group_name,
       max(target) FILTER (offer_type = 'check') AS required_check_measure,
       max(offer_discount_depth) FILTER (offer_type = 'check') AS check_depth,
       max(subject) FILTER (offer_type = 'visit') AS visit_group_name,
       (max(target) FILTER (offer_type = 'visit'))::INT AS required_transactions_count,
       max(offer_discount_depth) FILTER (offer_type = 'visit') AS visit_depth,
       max(subject) FILTER (offer_type = 'cross_sell') AS sku_name,
       max(offer_discount_depth) FILTER (offer_type = 'cross_sell') AS cross_sell_depth
FROM cheapest
JOIN personal_data USING (customer_id)
GROUP BY ALL
