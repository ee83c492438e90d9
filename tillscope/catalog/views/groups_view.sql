-- Purchases are summed per instant and ordered within a day, then over those slices, so that no
-- customer's whole history is sorted in one task.
WITH purchases AS (
    SELECT customer_id, group_id, transaction_datetime AS moment,
           unix_date(date(transaction_datetime)) AS slice,
           max(analysis_formation) AS as_of,
           count_if(sku_discount > 0) AS discounted_lines,
           min(if(sku_discount > 0, try_divide(double(sku_discount), sku_summ), NULL)) AS discount,
           sum(sku_summ) AS list_value, sum(sku_summ_paid) AS paid,
           sum(sku_amount * sku_purchase_price) AS cost
    FROM {database}.sales_lines
    GROUP BY customer_id, group_id, transaction_datetime, transaction_id
    DISTRIBUTE BY customer_id, slice
), instants AS (
    SELECT customer_id, slice, group_id, moment, max(as_of) AS as_of, count(*) AS purchases,
           sum(discounted_lines) AS discounted_lines, min(discount) AS discount,
           sum(list_value) AS list_value, sum(paid) AS paid, sum(cost) AS cost
    FROM purchases
    GROUP BY customer_id, slice, group_id, moment
), placed AS (
    SELECT *,
           sum(purchases) OVER (PARTITION BY customer_id, slice ORDER BY moment) AS through,
           sum(purchases) OVER (
               PARTITION BY customer_id, slice ORDER BY moment RANGE CURRENT ROW
           ) AS alongside
    FROM instants
), slices AS (
    SELECT customer_id, slice, group_id, max(as_of) AS as_of,
           sum(purchases) AS purchases, count(*) AS instants,
           min(moment) AS first_at, max(moment) AS last_at,
           min(through - alongside + 1) AS opens_at, max(through) AS closes_at,
           sum(discounted_lines) AS discounted_lines, min(discount) AS discount,
           sum(list_value) AS list_value, sum(paid) AS paid,
           sum(CAST(paid AS DECIMAL(37, 8)) - CAST(cost AS DECIMAL(37, 8)))
               FILTER (WHERE moment <= as_of) AS margin
    FROM placed
    GROUP BY customer_id, slice, group_id
), spans AS (
    SELECT *,
           coalesce(sum(purchases) OVER (
               PARTITION BY customer_id ORDER BY slice
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), 0) AS earlier,
           sum(purchases) OVER pair AS pair_purchases,
           extract(DAY FROM max(last_at) OVER pair - min(first_at) OVER pair) + 1 AS active_days,
           extract(DAY FROM lead(first_at) OVER (PARTITION BY customer_id, group_id ORDER BY slice)
               - last_at) AS next_gap
    FROM slices
    WINDOW pair AS (PARTITION BY customer_id, group_id)
)
SELECT customer_id, group_id,
       sum(purchases) / (max(earlier + closes_at) - min(earlier + opens_at) + 1)
           AS group_affinity_index,
       extract(DAY FROM max(as_of) - max(last_at)) * sum(purchases) / max(active_days)
           AS group_churn_rate,
       try_divide(
           sum((instants - 1) * active_days + coalesce(abs(next_gap * pair_purchases - active_days), 0)),
           max(active_days) * (sum(instants) - 1)
       ) AS group_stability_index,
       sum(margin) AS group_margin,
       sum(discounted_lines) / sum(purchases) AS group_discount_share,
       coalesce(min(discount), 0) AS group_minimum_discount,
       try_divide(double(sum(paid)), sum(list_value)) AS group_average_discount
FROM spans
GROUP BY customer_id, group_id
HAVING sum(instants) > 1 AND sum(discounted_lines) > 0 AND min(first_at) <= max(as_of)
