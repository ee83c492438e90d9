-- uses: sales_lines
WITH margins AS (
    SELECT transaction_store_id, sku_id,
           sum(sku_summ_paid - sku_amount::DECIMAL(19, 4) * sku_purchase_price) AS margin
    FROM sales_lines
    WHERE transaction_datetime <= analysis_formation
    GROUP BY ALL
), summed AS (
    SELECT *,
           sum(margin) OVER (PARTITION BY transaction_store_id ORDER BY margin DESC, sku_id)
               - margin AS ahead,
           sum(greatest(margin, 0)) OVER (PARTITION BY transaction_store_id) AS whole
    FROM margins
)
SELECT transaction_store_id, sku_id, margin,
       CASE WHEN margin <= 0 THEN 'loss'
            WHEN 100 * ahead < 80 * whole THEN 'A'
            WHEN 100 * ahead < 95 * whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM summed
