-- uses: customer_receipts
WITH RECURSIVE contacts AS (
    SELECT customer_id, 'phone ' || customer_primary_phone AS contact FROM personal_data
    UNION ALL
    SELECT customer_id, 'mail ' || translate(
        customer_primary_email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )
    FROM personal_data
), genuine AS (
    SELECT * FROM contacts QUALIFY count(*) OVER (PARTITION BY contact) <= 10
), reached (customer_id, member) AS (
    SELECT customer_id, customer_id FROM personal_data
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r
    JOIN genuine a ON a.customer_id = r.member
    JOIN genuine b ON b.contact = a.contact
)
SELECT customer_id, min(member) AS household_id, count(*) AS household_size,
       coalesce(sum(spend), 0)::DECIMAL(28, 4) AS household_spend
FROM reached
LEFT JOIN (
    SELECT customer_id AS member, sum(transaction_summ) AS spend FROM customer_receipts GROUP BY ALL
) USING (member)
GROUP BY customer_id
