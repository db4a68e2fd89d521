WITH gd AS (
    SELECT instance_number, log_time, bool_or(counted = 'Y') AS any_counted
    FROM metric_history GROUP BY instance_number, log_time
),
gate AS (
    SELECT instance_number, log_time,
           CAST(sum(CAST(any_counted AS INTEGER)) OVER (PARTITION BY instance_number ORDER BY log_time
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS counted_days
    FROM gd
)
SELECT instance_number, log_time, counted_days, counted_days >= 5 AS eligible FROM gate
