WITH h AS (SELECT DISTINCT * FROM metric_history)
SELECT log_time, metric_type, name, CAST(sum(value) AS DECIMAL(38,2)) AS total_value,
       count(DISTINCT instance_number) AS instances,
       count(DISTINCT CASE WHEN counted = 'Y' THEN instance_number END) AS counted_instances
FROM h GROUP BY log_time, metric_type, name
