WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY sku_id) AS support
    FROM (SELECT DISTINCT transaction_id, sku_id FROM checks WHERE sku_amount > 0)
)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS baskets,
       baskets / a.support AS confidence_ab, baskets / b.support AS confidence_ba,
       count(*) * (SELECT count(DISTINCT transaction_id) FROM items) / (a.support * b.support)
           AS lift
FROM items a
JOIN items b ON a.transaction_id = b.transaction_id AND a.sku_id < b.sku_id
GROUP BY a.sku_id, b.sku_id, a.support, b.support
HAVING count(*) >= 5
