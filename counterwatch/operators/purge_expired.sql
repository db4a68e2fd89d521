SELECT DISTINCT log_time, metric_type, name, instance_number, begin_snap_id, end_snap_id, counted, value,
       startup_time, daily_min, daily_avg, daily_max, comments
FROM metric_history
WHERE CAST(log_time AS TIMESTAMP) >= (SELECT CAST(max(log_time) AS TIMESTAMP) + INTERVAL 25 HOUR FROM metric_history) - INTERVAL 91 DAY
