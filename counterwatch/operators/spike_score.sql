WITH h AS (SELECT DISTINCT * FROM metric_history)
SELECT log_time, metric_type, name, instance_number,
CASE WHEN coalesce(daily_avg - CAST(daily_min AS DOUBLE), 0) <= 0 THEN 0.0
     ELSE (CAST(daily_max AS DOUBLE) - daily_avg) / (daily_avg - CAST(daily_min AS DOUBLE)) END AS spike_value
FROM h
