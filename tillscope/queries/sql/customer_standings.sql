-- Every customer score under three views of the sales: all lines, the lines up to the analysis
-- time, and the lines up to a year before it. Times are in microseconds.
-- uses: sales_lines
WITH visible AS (
    SELECT 'all' AS scope, analysis_formation AS moment, * FROM sales_lines
    UNION ALL
    SELECT 'now', analysis_formation, * FROM sales_lines
    UNION ALL
    SELECT 'year_ago', analysis_formation - INTERVAL 365 DAY, * FROM sales_lines
), totals AS (
    SELECT scope, customer_id,
           count(*)::HUGEINT AS lines,
           (sum(transaction_summ) * 10000)::HUGEINT AS check_units,
           epoch_us(max(transaction_datetime)) - epoch_us(min(transaction_datetime)) AS span,
           min(epoch_us(moment) - epoch_us(transaction_datetime))
               FILTER (transaction_datetime <= moment) AS idle,
           max(transaction_datetime) AS last_purchase,
           first(transaction_store_id ORDER BY transaction_datetime DESC, transaction_store_id)
               AS customer_primary_store
    FROM visible
    WHERE scope = 'all' OR transaction_datetime <= moment
    GROUP BY ALL
), placed AS (
    SELECT *,
           count(*) OVER (PARTITION BY scope) AS everybody,
           100 * row_number() OVER (
               PARTITION BY scope
               ORDER BY check_units * 1000000000000 // lines DESC, customer_id
           ) AS by_check,
           100 * row_number() OVER (
               PARTITION BY scope ORDER BY span // 86400000000 / lines, customer_id
           ) AS by_pace
    FROM totals
), levels AS (
    SELECT *,
           (by_check <= 10 * everybody)::INT + (by_check <= 35 * everybody)::INT AS check_level,
           (by_pace <= 10 * everybody)::INT + (by_pace <= 35 * everybody)::INT AS pace_level,
           if(span = 0, 2, (idle * lines > 2 * span)::INT + (idle * lines > 5 * span)::INT)
               AS churn_level
    FROM placed
)
SELECT scope, last_purchase, customer_id,
       check_units / lines / 10000 AS customer_average_check,
       ['Low', 'Medium', 'High'][check_level + 1] AS customer_average_check_segment,
       span / 86400000000 / lines AS customer_frequency,
       ['Rarely', 'Occasionally', 'Often'][pace_level + 1] AS customer_frequency_segment,
       idle / 86400000000 AS customer_inactive_period,
       idle * lines / nullif(span, 0) AS customer_churn_rate,
       ['Low', 'Medium', 'High'][churn_level + 1] AS customer_churn_segment,
       9 * check_level + 3 * pace_level + churn_level + 1 AS customer_segment,
       customer_primary_store
FROM levels
