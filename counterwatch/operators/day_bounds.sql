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
)
SELECT instance_number, log_time, startup_time, begin_snap_id, end_snap_id, extended FROM bounds
