-- The combinations of reward limits that the jobs use.
SELECT *, unnest([25, 50, 100]) AS margin_share
FROM (
    SELECT *, unnest([50, 80, 100]) AS discount_share_limit
    FROM (SELECT unnest([1, 2, 4]) AS churn_limit)
)
