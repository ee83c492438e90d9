-- Each customer's check total in every requested period, after its repair.
-- uses: sales_lines
WITH requested (call_name, since, until) AS (
    VALUES ('standard', TIMESTAMP '2021-01-01', TIMESTAMP '2023-03-13'),
           ('defaults', NULL, NULL),
           ('reversed', TIMESTAMP '2022-03-01', TIMESTAMP '2021-03-01'),
           ('early', TIMESTAMP '1990-01-01', TIMESTAMP '1991-01-01'),
           ('future', TIMESTAMP '2022-10-02', TIMESTAMP '2023-03-13')
), bounded AS (
    SELECT *, (SELECT min(transaction_datetime) FROM sales_lines) AS earliest,
           (SELECT as_of FROM analysis_time) AS as_of
    FROM requested
), repaired AS (
    SELECT call_name,
           if(since BETWEEN earliest AND coalesce(until, since), since, earliest) AS opens,
           if(until BETWEEN opens AND as_of, until, as_of) AS closes
    FROM bounded
)
SELECT call_name, customer_id, sum(transaction_summ) AS total, count(*) AS lines
FROM sales_lines
JOIN repaired ON transaction_datetime BETWEEN opens AND closes
GROUP BY ALL
