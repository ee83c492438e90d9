-- Exact positions among all customers, without sorting them in one task. A position adds up three
-- parts: the customers in lower bins of the score, those in earlier runs of the same bin, and the
-- place in the run, which is one score and one range of ids. Only the bins meet in one window.
WITH totals AS (
    SELECT customer_id, count(*) AS lines, sum(transaction_summ) AS check_total,
           max(transaction_datetime) - min(transaction_datetime) AS span,
           min(analysis_formation - transaction_datetime)
               FILTER (WHERE transaction_datetime <= analysis_formation) AS idle,
           max_by(transaction_store_id, struct(transaction_datetime, ~transaction_store_id)) AS store
    FROM {database}.sales_lines
    GROUP BY customer_id
), scored AS (
    -- The remainder is divided apart, so that equal fractions tie and different ones do not.
    SELECT *,
           CAST(total div lines AS DECIMAL(14, 0)) + CAST(total % lines AS DECIMAL(18, 4)) / lines
               AS score,
           shiftright(customer_id, 16) AS id_range
    FROM totals
    LATERAL VIEW explode(map('check', -check_total, 'pace', extract(DAY FROM span)))
        AS ranking, total
), in_runs AS (
    SELECT *,
           floor(1000 * sign(score) * log1p(abs(score))) AS bin,
           row_number() OVER (PARTITION BY ranking, score, id_range ORDER BY customer_id) AS place
    FROM scored
), runs AS (
    SELECT ranking, bin, score, id_range, count(*) AS size,
           sum(count(*)) OVER (PARTITION BY ranking, bin ORDER BY score, id_range) - count(*)
               AS before_run
    FROM in_runs
    GROUP BY ranking, bin, score, id_range
), bins AS (
    SELECT ranking, bin,
           sum(sum(size)) OVER (PARTITION BY ranking ORDER BY bin) - sum(size) AS before_bin,
           sum(sum(size)) OVER (PARTITION BY ranking) AS everybody
    FROM runs
    GROUP BY ranking, bin
), ranked AS (
    SELECT *, 100 * (before_bin + before_run + place) AS percent,
           int(percent <= 10 * everybody) + int(percent <= 35 * everybody) AS level
    FROM in_runs
    JOIN runs USING (ranking, bin, score, id_range)
    JOIN bins USING (ranking, bin)
), levels AS (
    SELECT customer_id, lines, check_total, store,
           CAST(span AS DECIMAL(18, 6)) AS span_seconds, CAST(idle AS DECIMAL(18, 6)) AS idle_seconds,
           max(level) FILTER (WHERE ranking = 'check') AS check_level,
           max(level) FILTER (WHERE ranking = 'pace') AS pace_level
    FROM ranked
    WHERE idle IS NOT NULL
    GROUP BY ALL
), churning AS (
    SELECT *, idle_seconds * CAST(lines AS DECIMAL(19, 0)) AS scaled_idle,
           if(span_seconds = 0, 2,
              int(scaled_idle > 2 * span_seconds) + int(scaled_idle > 5 * span_seconds)) AS churn_level
    FROM levels
)
SELECT customer_id,
       double(check_total) / lines AS customer_average_check,
       array('Low', 'Medium', 'High')[check_level] AS customer_average_check_segment,
       double(span_seconds) / 86400 / lines AS customer_frequency,
       array('Rarely', 'Occasionally', 'Often')[pace_level] AS customer_frequency_segment,
       double(idle_seconds) / 86400 AS customer_inactive_period,
       try_divide(double(scaled_idle), span_seconds) AS customer_churn_rate,
       array('Low', 'Medium', 'High')[churn_level] AS customer_churn_segment,
       9 * check_level + 3 * pace_level + churn_level + 1 AS customer_segment,
       store AS customer_primary_store
FROM churning
