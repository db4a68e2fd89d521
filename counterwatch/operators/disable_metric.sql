WITH c AS (SELECT DISTINCT * FROM metric_catalog), hit AS (
    SELECT *, coalesce(name LIKE '%' AND metric_type LIKE 'WAIT CLASS', false) AS m FROM c
)
SELECT metric_type, name, CASE WHEN m THEN 'N' ELSE monitored END AS monitored,
       CASE WHEN m THEN 'capacity_admin' ELSE who END AS who,
       CASE WHEN m THEN NULL ELSE pct_threshold END AS pct_threshold,
       amt_threshold, spike_threshold,
       CASE WHEN m THEN (SELECT CAST(max(log_time) AS TIMESTAMP) + INTERVAL 25 HOUR FROM metric_history) ELSE updated END AS updated
FROM hit
