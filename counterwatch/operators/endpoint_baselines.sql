WITH h AS (SELECT DISTINCT * FROM metric_history),
c AS (
    SELECT DISTINCT metric_type, name, pct_threshold, amt_threshold, spike_threshold
    FROM metric_catalog WHERE monitored = 'Y'
),
a AS (
    SELECT metric_type, name, instance_number, min(value) AS min_value,
           CASE WHEN count(value) > 0 THEN CAST(sum(value) AS DOUBLE) / count(value) END AS avg_value,
           max(value) AS max_value
    FROM h WHERE counted = 'Y' GROUP BY metric_type, name, instance_number
)
SELECT c.metric_type, c.name, a.instance_number, c.pct_threshold, c.amt_threshold,
       c.spike_threshold, a.min_value, a.avg_value, a.max_value,
       a.avg_value * (1 + CAST(coalesce(c.pct_threshold, 0) AS DOUBLE) / 100) AS high_threshold,
       CAST(NULL AS DECIMAL(28,2)) AS min_daily_min, CAST(NULL AS DOUBLE) AS avg_daily_avg,
       CAST(NULL AS DECIMAL(28,2)) AS max_daily_max, CAST(NULL AS DOUBLE) AS daily_max_threshold
FROM c LEFT JOIN a ON c.metric_type = a.metric_type AND c.name = a.name
