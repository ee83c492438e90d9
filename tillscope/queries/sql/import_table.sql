-- uses: complete_records
WITH fit AS (
    SELECT * FROM complete_records
    WHERE table_name = 'checks' AND ids[2] IN (SELECT sku_id FROM sku)
)
SELECT line_id, ids[1] AS transaction_id, ids[2] AS sku_id, amounts[3] AS sku_amount,
       amounts[4] AS sku_summ, amounts[5] AS sku_summ_paid, amounts[6] AS sku_discount
FROM fit
WHERE file_id NOT IN (
    SELECT file_id FROM import_lines
    WHERE table_name = 'checks' AND line_id NOT IN (SELECT line_id FROM fit)
)
