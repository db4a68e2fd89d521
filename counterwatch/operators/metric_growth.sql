WITH h AS (SELECT DISTINCT * FROM metric_history), c AS (
    SELECT metric_type, name, instance_number, log_time,
           CAST(log_time - DATE '1970-01-01' AS DOUBLE) AS x, CAST(value AS DOUBLE) AS y
    FROM h WHERE counted = 'Y'
), g AS (
    SELECT metric_type, name, instance_number, count(log_time) AS days,
           min(log_time) AS first_day, max(log_time) AS last_day, avg(y) AS avg_value,
           regr_slope(y, x) AS slope_per_day, regr_r2(y, x) AS r2
    FROM c GROUP BY metric_type, name, instance_number
)
SELECT *, CASE WHEN avg_value > 0 THEN slope_per_day * 30 * 100 / avg_value END AS growth_pct_30d
FROM g
