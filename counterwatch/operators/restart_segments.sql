WITH snaps AS (
    SELECT DISTINCT snap_id, instance_number, startup_time, begin_interval_time,
           end_interval_time, snap_time, CAST(begin_interval_time AS DATE) AS log_time
    FROM snapshots
),
segs AS (
    SELECT instance_number, log_time, startup_time, min(snap_id) AS first_snap_id,
           max(snap_id) AS last_snap_id, count(*) AS snapshots
    FROM snaps GROUP BY instance_number, log_time, startup_time
)
SELECT instance_number, log_time, startup_time, first_snap_id, last_snap_id, snapshots FROM segs
