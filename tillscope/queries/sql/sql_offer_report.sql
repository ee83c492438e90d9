-- uses: all_offers, customers_view, group_margin_by_period
WITH per_customer AS (
    SELECT c.customer_segment, t.offer_type,
           (SELECT count(*) FROM all_offers o
            WHERE o.customer_id = c.customer_id AND o.offer_type = t.offer_type) AS offer_rows,
           (SELECT sum(offer_discount_depth) FROM all_offers o
            WHERE o.customer_id = c.customer_id AND o.offer_type = t.offer_type) AS depths,
           (SELECT sum(group_margin) FROM group_margin_by_period
            WHERE result_customer_id = c.customer_id) AS margin
    FROM customers_view c, (VALUES ('check'), ('visit'), ('cross_sell')) t(offer_type)
)
SELECT customer_segment, offer_type, count(*) AS segment_customers,
       count(*) FILTER (offer_rows > 0) AS offered_customers,
       sum(offer_rows)::BIGINT AS offers,
       sum(depths) / sum(offer_rows) AS mean_depth,
       coalesce(sum(margin) FILTER (offer_rows > 0), 0)::DECIMAL(38, 8) AS offered_margin
FROM per_customer
GROUP BY ALL
