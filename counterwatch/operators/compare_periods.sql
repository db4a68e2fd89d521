WITH snaps AS (
  SELECT DISTINCT instance_number, snap_id, startup_time, end_interval_time, begin_interval_time::DATE AS log_time
  FROM snapshots
), latest AS (SELECT max(log_time) AS day FROM snaps
), steps AS (
  SELECT a.instance_number, a.snap_id, b.snap_id AS previous_id,
         CASE WHEN a.log_time > day - 7 THEN 'after' ELSE 'before' END AS period,
         date_diff('microsecond', b.end_interval_time, a.end_interval_time) / 3.6e9 AS hours
  FROM snaps a ASOF JOIN snaps b ON a.instance_number = b.instance_number AND a.snap_id > b.snap_id, latest
  WHERE a.startup_time = b.startup_time AND a.end_interval_time > b.end_interval_time AND a.log_time > day - 14
), readings AS (
  SELECT DISTINCT 'statistic' AS family, instance_number, snap_id, stat_name AS name, value
  FROM stat_counters WHERE stat_name NOT LIKE '%memory%'
  UNION ALL SELECT DISTINCT 'wait', instance_number, snap_id, event_name, time_waited_micro FROM wait_counters
  UNION ALL SELECT DISTINCT 'waits', instance_number, snap_id, event_name, total_waits FROM wait_counters
  UNION ALL SELECT DISTINCT 'time', instance_number, snap_id, stat_name, value FROM time_counters
), rates AS (
  SELECT c.family, c.instance_number, c.name,
         sum(c.value - o.value) FILTER (period = 'before')::DOUBLE / sum(hours) FILTER (period = 'before') AS before_per_hour,
         sum(c.value - o.value) FILTER (period = 'after')::DOUBLE / sum(hours) FILTER (period = 'after') AS after_per_hour
  FROM steps s
  JOIN readings c ON c.instance_number = s.instance_number AND c.snap_id = s.snap_id
  JOIN readings o ON o.instance_number = s.instance_number AND o.snap_id = s.previous_id
                 AND o.family = c.family AND o.name = c.name
  WHERE c.value >= o.value
  GROUP BY ALL
)
SELECT *, CASE WHEN before_per_hour <> 0 THEN 100 * (after_per_hour / before_per_hour - 1) END AS change_pct,
       row_number() OVER (PARTITION BY family, instance_number
                          ORDER BY coalesce(abs(after_per_hour - before_per_hour), 0) DESC, name)::INT AS change_rank
FROM rates
