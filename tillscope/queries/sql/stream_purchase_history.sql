-- uses: purchase_history
SELECT * FROM purchase_history
