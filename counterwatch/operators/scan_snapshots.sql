WITH snaps AS (
    SELECT DISTINCT snap_id, instance_number, startup_time, begin_interval_time,
           end_interval_time, snap_time, CAST(begin_interval_time AS DATE) AS log_time
    FROM snapshots
)
SELECT snap_id, instance_number, startup_time, begin_interval_time, end_interval_time,
       snap_time, log_time
FROM snaps
