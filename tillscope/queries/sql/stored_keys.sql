-- The primary keys that the tables hold.
SELECT 'personal_data' AS table_name, customer_id AS id FROM personal_data
UNION ALL SELECT 'cards', customer_card_id FROM cards
UNION ALL SELECT 'groups_sku', group_id FROM groups_sku
UNION ALL SELECT 'sku', sku_id FROM sku
UNION ALL SELECT 'card_transactions', transaction_id FROM card_transactions
