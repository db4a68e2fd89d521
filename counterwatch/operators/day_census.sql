WITH snaps AS (
    SELECT DISTINCT snap_id, instance_number, startup_time, begin_interval_time,
           end_interval_time, snap_time, CAST(begin_interval_time AS DATE) AS log_time
    FROM snapshots
),
per AS (
    SELECT log_time, instance_number, count(DISTINCT startup_time) AS startups,
           min(snap_id) AS lo, max(snap_id) AS hi
    FROM snaps GROUP BY log_time, instance_number
)
SELECT log_time, CAST(sum(startups) AS BIGINT) AS startups, CAST(count(*) AS BIGINT) AS instances,
       min(lo) AS min_snap_id, max(hi) AS max_snap_id, bool_or(startups > 1) AS restarted
FROM per GROUP BY log_time
