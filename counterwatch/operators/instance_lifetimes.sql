WITH snaps AS (
    SELECT DISTINCT snap_id, instance_number, startup_time, end_interval_time FROM snapshots
)
SELECT instance_number, startup_time, min(snap_id) AS first_snap_id, max(snap_id) AS last_snap_id,
       count(DISTINCT snap_id) AS snapshots, max(end_interval_time) AS last_seen,
       date_diff('second', startup_time, max(end_interval_time)) / 3600.0 AS hours_up
FROM snaps GROUP BY instance_number, startup_time
