-- uses: complete_records
WITH versions AS (
    SELECT *, NULL::BIGINT AS source_line_id
    FROM stores
    WHERE transaction_store_id IS NOT NULL AND sku_id IS NOT NULL
    UNION ALL
    SELECT ids[1], ids[2], amounts[3], amounts[4], line_id
    FROM complete_records
    WHERE table_name = 'stores' AND ids[2] IN (SELECT sku_id FROM sku)
)
SELECT * FROM versions
QUALIFY row_number() OVER (
    PARTITION BY transaction_store_id, sku_id
    ORDER BY source_line_id DESC NULLS LAST, sku_retail_price DESC, sku_purchase_price DESC
) = 1
