-- Each pair's smallest discount, also as exact steps of five percent.
-- uses: sales_lines
WITH fractions AS (
    SELECT customer_id, group_id,
           (sku_discount::DECIMAL(28, 4) * 10000)::HUGEINT * sign(sku_summ) AS part,
           (abs(sku_summ)::DECIMAL(28, 4) * 10000)::HUGEINT AS whole
    FROM sales_lines
    WHERE sku_discount > 0 AND sku_summ <> 0
)
SELECT customer_id, group_id,
       min(part / whole) AS least_discount,
       min(((200 * part + whole) // (2 * whole) + 4) // 5 * 5) AS reward_depth,
       min((20 * part // whole + (20 * part % whole > 0)::INT) * 5) AS cross_sell_depth
FROM fractions
GROUP BY ALL
