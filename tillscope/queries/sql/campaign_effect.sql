WITH outcomes AS (
    SELECT o.offer_id, campaign_id, offer_discount_depth,
           coalesce(sum(group_summ_paid::DECIMAL(28, 4) - group_cost), 0) AS margin,
           coalesce(bool_or(group_summ > 0), false) AS responded
    FROM past_offers o
    LEFT JOIN offer_sales s ON s.offer_id = o.offer_id AND sold_at BETWEEN start_date AND end_date
    GROUP BY ALL
), arms AS (
    SELECT campaign_id, offer_discount_depth, count(*) AS size, avg(responded::INT) AS rate,
           sum(margin) / count(*) AS mean, var_samp(margin) AS variance
    FROM outcomes
    GROUP BY ALL
)
SELECT t.campaign_id, t.offer_discount_depth,
       t.size AS offers, coalesce(c.size, 0) AS control_offers,
       t.rate AS response_rate, c.rate AS control_response_rate,
       t.mean - c.mean AS extra_margin,
       sqrt(t.variance / t.size + c.variance / c.size) AS standard_error
FROM arms t
LEFT JOIN arms c ON c.campaign_id = t.campaign_id AND c.offer_discount_depth = 0
WHERE t.offer_discount_depth <> 0
