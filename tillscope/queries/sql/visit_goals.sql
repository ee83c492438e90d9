-- The visit offers of a two-day and a seven-day campaign, before the added visits.
-- uses: rewards_by_limits
WITH paces AS (
    SELECT customer_id, count(*)::HUGEINT AS lines,
           epoch_us(max(transaction_datetime)) - epoch_us(min(transaction_datetime)) AS span
    FROM sales_lines
    GROUP BY ALL
), quotients AS (
    SELECT *, campaign_days * lines * 86400000000 // span AS whole,
           campaign_days * lines * 86400000000 % span AS rest
    FROM (SELECT *, unnest([2, 7]) AS campaign_days FROM paces WHERE span > 0)
)
SELECT customer_id, group_name, offer_discount_depth, campaign_days,
       whole + (2 * rest + whole % 2 > span)::INT AS usual_visits
FROM rewards_by_limits
JOIN quotients USING (customer_id)
WHERE limits = [4, 50, 25]
