WITH h AS (SELECT DISTINCT * FROM metric_history),
c AS (
    SELECT DISTINCT metric_type, name, pct_threshold, amt_threshold, spike_threshold
    FROM metric_catalog WHERE monitored = 'Y'
),
d AS (SELECT max(log_time) + 1 AS as_of FROM metric_history)
SELECT h.metric_type, h.name, h.instance_number, c.pct_threshold, c.amt_threshold,
       c.spike_threshold, min(h.value) AS min_value,
       CASE WHEN count(h.value) > 0 THEN CAST(sum(h.value) AS DOUBLE) / count(h.value) END AS avg_value,
       max(h.value) AS max_value,
       CASE WHEN count(h.value) > 0 THEN CAST(sum(h.value) AS DOUBLE) / count(h.value) END * (1 + CAST(coalesce(c.pct_threshold, 0) AS DOUBLE) / 100) AS high_threshold,
       min(h.daily_min) AS min_daily_min,
       CASE WHEN count(h.daily_avg) > 0 THEN sum(h.daily_avg) / count(h.daily_avg) END AS avg_daily_avg,
       max(h.daily_max) AS max_daily_max,
       CAST(max(h.daily_max) AS DOUBLE) * (1 + CAST(coalesce(c.pct_threshold, 0) AS DOUBLE) / 100) AS daily_max_threshold
FROM h JOIN c ON h.metric_type = c.metric_type AND h.name = c.name CROSS JOIN d
WHERE h.counted = 'Y' AND h.log_time BETWEEN d.as_of - 365 AND d.as_of - 1
GROUP BY h.metric_type, h.name, h.instance_number, c.pct_threshold, c.amt_threshold,
         c.spike_threshold
