-- uses: purchase_span, min_discount
SELECT * FROM purchase_span JOIN min_discount USING (customer_id, group_id)
