SELECT DISTINCT metric_type, name, monitored, who, pct_threshold, amt_threshold, spike_threshold, updated
FROM metric_catalog WHERE name LIKE '%' AND metric_type LIKE 'STAT%'
