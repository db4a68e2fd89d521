WITH h AS (SELECT DISTINCT * FROM metric_history),
c AS (
    SELECT DISTINCT metric_type, name, pct_threshold, amt_threshold, spike_threshold
    FROM metric_catalog WHERE monitored = 'Y'
),
gd AS (
    SELECT instance_number, log_time, bool_or(counted = 'Y') AS any_counted
    FROM metric_history GROUP BY instance_number, log_time
),
gate AS (
    SELECT instance_number, log_time,
           CAST(sum(CAST(any_counted AS INTEGER)) OVER (PARTITION BY instance_number ORDER BY log_time
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS counted_days
    FROM gd
),
hb AS (
    SELECT h.*, c.pct_threshold, c.amt_threshold, c.spike_threshold,
           min(CASE WHEN h.counted = 'Y' THEN h.value END) OVER w AS min_value,
           sum(CASE WHEN h.counted = 'Y' THEN h.value END) OVER w AS value_sum,
           count(CASE WHEN h.counted = 'Y' THEN h.value END) OVER w AS value_count,
           max(CASE WHEN h.counted = 'Y' THEN h.value END) OVER w AS max_value,
           min(CASE WHEN h.counted = 'Y' THEN h.daily_min END) OVER w AS min_daily_min,
           sum(CASE WHEN h.counted = 'Y' THEN h.daily_avg END) OVER w AS daily_avg_sum,
           count(CASE WHEN h.counted = 'Y' THEN h.daily_avg END) OVER w AS daily_avg_count,
           max(CASE WHEN h.counted = 'Y' THEN h.daily_max END) OVER w AS max_daily_max,
           count(CASE WHEN h.counted = 'Y' THEN 1 END) OVER w AS counted_rows
    FROM h JOIN c ON h.metric_type = c.metric_type AND h.name = c.name
    WINDOW w AS (PARTITION BY h.metric_type, h.name, h.instance_number
                 ORDER BY h.log_time - DATE '1970-01-01' RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING)
),
j AS (
    SELECT hb.*,
           CASE WHEN value_count > 0 THEN CAST(value_sum AS DOUBLE) / value_count END AS avg_value,
           CASE WHEN value_count > 0 THEN CAST(value_sum AS DOUBLE) / value_count END * (1 + CAST(coalesce(pct_threshold, 0) AS DOUBLE) / 100) AS high_threshold,
           CASE WHEN daily_avg_count > 0 THEN daily_avg_sum / daily_avg_count END AS avg_daily_avg,
           CAST(max_daily_max AS DOUBLE) * (1 + CAST(coalesce(pct_threshold, 0) AS DOUBLE) / 100) AS daily_max_threshold,
           CASE WHEN coalesce(daily_avg - CAST(daily_min AS DOUBLE), 0) <= 0 THEN 0.0
     ELSE (CAST(daily_max AS DOUBLE) - daily_avg) / (daily_avg - CAST(daily_min AS DOUBLE)) END AS spike_value
    FROM hb JOIN gate g ON hb.instance_number = g.instance_number AND hb.log_time = g.log_time
    WHERE hb.counted = 'Y' AND hb.counted_rows > 0 AND g.counted_days >= 5
),
warn AS (
    SELECT log_time, metric_type, name, instance_number, value, min_value, avg_value, max_value,
           high_threshold, daily_min, daily_avg, daily_max, min_daily_min, avg_daily_avg,
           max_daily_max, daily_max_threshold, spike_value,
           CAST(spike_threshold AS DECIMAL(28,2)) AS spike_threshold,
           CASE WHEN coalesce(value * value_count * 100 > value_sum * (100 + coalesce(pct_threshold, 0)) AND value > amt_threshold, false) THEN 'TOTAL THRESHOLD EXCEEDED'
                WHEN coalesce(daily_max * 100 > max_daily_max * (100 + coalesce(pct_threshold, 0)) AND daily_max > amt_threshold, false) THEN 'DAILY MAX THRESHOLD EXCEEDED'
                WHEN coalesce(daily_avg > CAST(daily_min AS DOUBLE) AND spike_value > CAST(spike_threshold AS DOUBLE) AND daily_max > amt_threshold, false) THEN 'SPIKE THRESHOLD EXCEEDED' END AS warning_type,
           comments
    FROM j
)
SELECT log_time, metric_type, name, instance_number, value, min_value, avg_value, max_value,
       high_threshold, daily_min, daily_avg, daily_max, min_daily_min, avg_daily_avg,
       max_daily_max, daily_max_threshold, spike_value, spike_threshold, warning_type, comments
FROM warn WHERE warning_type IS NOT NULL
