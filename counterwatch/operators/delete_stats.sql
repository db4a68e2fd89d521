WITH h AS (SELECT DISTINCT log_time, metric_type, name, instance_number, begin_snap_id, end_snap_id, counted, value,
       startup_time, daily_min, daily_avg, daily_max, comments FROM metric_history),
k AS (SELECT DISTINCT metric_type, name FROM metric_catalog WHERE name LIKE '%' AND metric_type LIKE '%'),
f AS (
    SELECT h.*, (h.log_time = (SELECT max(log_time) FROM metric_history) AND k.name IS NOT NULL) AS hit
    FROM h LEFT JOIN k ON h.metric_type = k.metric_type AND h.name = k.name
)
SELECT log_time, metric_type, name, instance_number, begin_snap_id, end_snap_id, counted, value,
       startup_time, daily_min, daily_avg, daily_max, comments
FROM f WHERE NOT hit
