WITH c AS (SELECT DISTINCT * FROM metric_catalog), hit AS (
    SELECT *, coalesce(name LIKE '%' AND metric_type LIKE 'EVENT', false) AS m FROM c
)
SELECT metric_type, name, CASE WHEN m THEN 'Y' ELSE monitored END AS monitored,
       CASE WHEN m THEN 'capacity_admin' ELSE who END AS who,
       CASE WHEN m THEN CAST(50 AS DECIMAL(28,2)) ELSE pct_threshold END AS pct_threshold,
       CASE WHEN m THEN CAST(10000 AS DECIMAL(28,2)) ELSE amt_threshold END AS amt_threshold,
       CASE WHEN m THEN CAST(20 AS DECIMAL(28,2)) ELSE spike_threshold END AS spike_threshold,
       CASE WHEN m THEN (SELECT CAST(max(log_time) AS TIMESTAMP) + INTERVAL 25 HOUR FROM metric_history) ELSE updated END AS updated
FROM hit
