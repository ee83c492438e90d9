-- uses: check_offers_by_quantity, visit_offers, cross_sell_offers
SELECT 'check' AS offer_type, customer_id, group_name AS subject,
       required_check_measure AS target, offer_discount_depth
FROM check_offers_by_quantity
UNION ALL
SELECT 'visit', customer_id, group_name, required_transactions_count, offer_discount_depth
FROM visit_offers
UNION ALL
SELECT 'cross_sell', customer_id, sku_name, NULL, offer_discount_depth
FROM cross_sell_offers
