SELECT group_id, count(*) AS line_count, avg(rate) AS mean_discount,
       if(min(rate) < max(rate), regr_slope(sku_amount, rate), NULL) AS slope,
       if(min(rate) < max(rate), regr_intercept(sku_amount, rate), NULL) AS intercept
FROM (
    SELECT *, round(sku_discount::DOUBLE * 10000) / round(sku_summ::DOUBLE * 10000) AS rate
    FROM checks
    WHERE sku_amount > 0 AND sku_summ > 0 AND sku_discount >= 0
)
JOIN sku USING (sku_id)
WHERE group_id IS NOT NULL
GROUP BY group_id
