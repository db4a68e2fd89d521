WITH snaps AS (
    SELECT DISTINCT snap_id, instance_number, startup_time, begin_interval_time,
           end_interval_time, snap_time, CAST(begin_interval_time AS DATE) AS log_time
    FROM snapshots
),
segs AS (
    SELECT instance_number, log_time, startup_time, min(snap_id) AS first_snap_id,
           max(snap_id) AS last_snap_id, count(*) AS snapshots
    FROM snaps GROUP BY instance_number, log_time, startup_time
),
opening AS (
    SELECT instance_number, log_time - 1 AS log_time, arg_min(snap_id, snap_id) AS next_snap_id,
           arg_min(startup_time, snap_id) AS next_startup
    FROM snaps GROUP BY instance_number, log_time
),
lastseg AS (
    SELECT instance_number, log_time, max(first_snap_id) AS last_first
    FROM segs GROUP BY instance_number, log_time
),
bounds AS (
    SELECT s.instance_number, s.log_time, s.startup_time, s.first_snap_id AS begin_snap_id,
           CASE WHEN s.first_snap_id = l.last_first AND o.next_startup = s.startup_time
                THEN o.next_snap_id ELSE s.last_snap_id END AS end_snap_id,
           coalesce(s.first_snap_id = l.last_first AND o.next_startup = s.startup_time, false)
               AS extended
    FROM segs s JOIN lastseg l USING (instance_number, log_time)
    LEFT JOIN opening o USING (instance_number, log_time)
),
ser AS (
    SELECT 'STATISTIC' AS metric_type, stat_name AS name, instance_number, snap_id, value
    FROM stat_counters
),
rd AS (
    SELECT DISTINCT b.instance_number, b.log_time, b.startup_time, s.metric_type, s.name,
           s.snap_id, s.value
    FROM ser s JOIN bounds b
      ON s.instance_number = b.instance_number
     AND s.snap_id BETWEEN b.begin_snap_id AND b.end_snap_id
),
dl AS (
    SELECT *, value - lag(value) OVER w AS delta,
           first_value(value) OVER wa AS first_reading,
           min(snap_id) OVER wa AS fs, max(snap_id) OVER wa AS ls
    FROM rd
    WINDOW w AS (PARTITION BY metric_type, name, instance_number, log_time, startup_time
                 ORDER BY snap_id),
           wa AS (PARTITION BY metric_type, name, instance_number, log_time, startup_time
                  ORDER BY snap_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
seg AS (
    SELECT log_time, metric_type, name, instance_number, startup_time,
           min(fs) AS begin_snap_id, min(ls) AS end_snap_id,
           CAST(max(value) - min(first_reading) AS DECIMAL(28,2)) AS value,
           CAST(min(delta) AS DECIMAL(28,2)) AS daily_min,
           CAST(sum(delta) AS DOUBLE) / count(delta) AS daily_avg,
           CAST(max(delta) AS DECIMAL(28,2)) AS daily_max,
           sum(delta) AS delta_sum, count(delta) AS delta_count
    FROM dl WHERE delta IS NOT NULL
    GROUP BY log_time, metric_type, name, instance_number, startup_time
)
SELECT instance_number, log_time, startup_time, name, snap_id, value AS reading,
       CAST(delta AS DECIMAL(28,2)) AS delta, first_reading, fs AS first_snap_id,
       ls AS last_snap_id
FROM dl WHERE snap_id > fs
