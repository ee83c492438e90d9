-- uses: sales_lines
SELECT customer_id, group_id,
       sum(sku_summ_paid)::DOUBLE / nullif(sum(sku_summ), 0)::DOUBLE AS group_average_discount
FROM sales_lines
GROUP BY ALL
