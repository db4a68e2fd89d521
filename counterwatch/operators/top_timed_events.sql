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
waits AS (
    SELECT DISTINCT instance_number, snap_id, event_name AS name, wait_class,
           time_waited_micro AS micros, total_waits AS waits
    FROM wait_counters
),
cpu AS (
    SELECT DISTINCT instance_number, snap_id, stat_name AS name, 'CPU' AS wait_class,
           value AS micros, CAST(NULL AS DECIMAL(28,2)) AS waits
    FROM time_counters WHERE contains(lower(stat_name), 'cpu')
),
readings AS (
    SELECT b.log_time, b.startup_time, r.*
    FROM (SELECT * FROM waits UNION ALL SELECT * FROM cpu) r
    JOIN bounds b ON b.instance_number = r.instance_number
                 AND r.snap_id BETWEEN b.begin_snap_id AND b.end_snap_id
),
seg_use AS (
    SELECT log_time, instance_number, startup_time, name, max(snap_id) AS seen,
           arg_max(wait_class, snap_id) AS wait_class,
           greatest(0, arg_max(micros, snap_id) FILTER (micros IS NOT NULL)
                     - arg_min(micros, snap_id) FILTER (micros IS NOT NULL)) AS micros,
           CASE WHEN count(waits) > 0
                THEN greatest(0, arg_max(waits, snap_id) FILTER (waits IS NOT NULL)
                               - arg_min(waits, snap_id) FILTER (waits IS NOT NULL)) END AS waits
    FROM readings GROUP BY log_time, instance_number, startup_time, name
),
day_use AS (
    SELECT log_time, instance_number, name, arg_max(wait_class, seen) AS wait_class,
           sum(micros) AS micros, sum(waits) AS waits
    FROM seg_use GROUP BY log_time, instance_number, name
),
entries AS (
    SELECT log_time, instance_number, name, wait_class, micros, waits
    FROM day_use WHERE wait_class NOT IN ('Idle', 'CPU') AND micros > 0
    UNION ALL
    SELECT log_time, instance_number, 'CPU Used', 'CPU', sum(micros), NULL
    FROM day_use WHERE wait_class = 'CPU' GROUP BY log_time, instance_number HAVING sum(micros) > 0
),
ranked AS (
    SELECT *, sum(micros) OVER (PARTITION BY log_time, instance_number) AS total,
           row_number() OVER (PARTITION BY log_time, instance_number
                              ORDER BY micros DESC, name) AS position
    FROM entries
)
SELECT log_time, instance_number, position, name, wait_class,
       round(CAST(micros AS DECIMAL(38,2)) / 1000000, 2) AS time_sec,
       100 * CAST(micros AS DOUBLE) / CAST(total AS DOUBLE) AS pct_of_total, waits,
       CASE WHEN waits > 0 THEN CAST(micros AS DOUBLE) / 1000 / CAST(waits AS DOUBLE) END AS avg_wait_ms
FROM ranked WHERE position <= 5
