WITH days AS (SELECT DISTINCT CAST(begin_interval_time AS DATE) AS log_time FROM snapshots)
SELECT log_time, CAST(NULL AS VARCHAR) AS metric_type, CAST(NULL AS VARCHAR) AS name
FROM days WHERE log_time NOT IN (
    SELECT log_time FROM metric_history WHERE name LIKE '%' AND metric_type LIKE '%')
