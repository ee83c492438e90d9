-- uses: customer_standings
WITH moves AS (
    SELECT coalesce(max(customer_segment) FILTER (scope = 'year_ago'), 0) AS from_segment,
           max(customer_segment) FILTER (scope = 'now') AS to_segment
    FROM customer_standings
    GROUP BY customer_id
)
SELECT from_segment, to_segment, count(*) AS customers,
       customers / sum(customers) OVER (PARTITION BY from_segment) AS from_share
FROM moves
WHERE to_segment IS NOT NULL
GROUP BY from_segment, to_segment
