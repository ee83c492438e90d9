-- The margin of every purchase up to the analysis time.
-- uses: purchase_history
SELECT *, group_summ_paid - group_cost AS margin
FROM purchase_history
WHERE transaction_datetime <= (SELECT as_of FROM analysis_time)
