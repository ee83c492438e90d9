-- Receipts with the holder of their card.
SELECT r.*, c.customer_id
FROM card_transactions r
JOIN cards c ON c.customer_card_id = r.customer_card_id
