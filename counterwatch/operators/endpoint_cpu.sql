WITH snaps AS (
    SELECT DISTINCT snap_id, instance_number, startup_time, begin_interval_time,
           end_interval_time, snap_time, CAST(snap_time AS DATE) AS log_time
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
tc AS (
    SELECT DISTINCT c.instance_number, c.snap_id, c.stat_id, t.stat_name, c.value
    FROM time_counters c JOIN time_names t ON c.stat_id = t.stat_id
),
ser AS (
    SELECT 'OS STAT' AS metric_type, 'CPU Used' AS name, instance_number, snap_id,
           CAST(round(sum(coalesce(value, 0)), -4) / 1000000 AS DECIMAL(28,2)) AS value
    FROM tc WHERE lower(stat_name) LIKE '%cpu%'
    GROUP BY instance_number, snap_id
),
ep AS (
    SELECT b.instance_number, b.log_time, b.startup_time, b.begin_snap_id, b.end_snap_id,
           s.metric_type, s.name,
           max(CASE WHEN s.snap_id = b.begin_snap_id THEN coalesce(s.value, 0) END) AS opening,
           max(CASE WHEN s.snap_id = b.end_snap_id THEN coalesce(s.value, 0) END) AS closing,
           bool_or(s.snap_id = b.begin_snap_id) AS has_open,
           bool_or(s.snap_id = b.end_snap_id) AS has_close
    FROM bounds b JOIN ser s
      ON s.instance_number = b.instance_number
     AND (s.snap_id = b.begin_snap_id OR s.snap_id = b.end_snap_id)
    GROUP BY b.instance_number, b.log_time, b.startup_time, b.begin_snap_id, b.end_snap_id,
             s.metric_type, s.name
),
eseg AS (
    SELECT log_time, metric_type, name, instance_number, startup_time, begin_snap_id,
           end_snap_id, CAST(closing - opening AS DECIMAL(28,2)) AS value
    FROM ep WHERE has_open AND has_close
),
cpu_seg AS (
    SELECT b.log_time, 'OS STAT' AS metric_type, 'CPU Used' AS name, b.instance_number,
           b.startup_time, b.begin_snap_id, b.end_snap_id, e.value
    FROM bounds b LEFT JOIN eseg e
      ON b.instance_number = e.instance_number AND b.log_time = e.log_time
     AND b.startup_time = e.startup_time
)
SELECT log_time, metric_type, name, instance_number, startup_time, begin_snap_id, end_snap_id, value
FROM cpu_seg
