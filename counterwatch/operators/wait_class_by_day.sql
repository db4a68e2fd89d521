WITH s AS (
    SELECT DISTINCT snap_id, instance_number, begin_interval_time, end_interval_time FROM snapshots
),
bk AS (
    SELECT instance_number, CAST(date_trunc('day', begin_interval_time) AS TIMESTAMP) AS snap_time,
           min(snap_id) + (0) AS open_id, max(snap_id) AS max_snap_id
    FROM s GROUP BY instance_number, date_trunc('day', begin_interval_time)
),
r AS (
    SELECT DISTINCT instance_number, snap_id, event_name AS name, wait_class,
           CAST(time_waited_micro AS DECIMAL(28,2)) AS time_waited_micro FROM wait_counters
),
o AS (
    SELECT bk.instance_number, bk.snap_time, bk.open_id, bk.max_snap_id, r.name, r.wait_class, r.time_waited_micro AS o_time_waited_micro
    FROM bk JOIN r ON r.instance_number = bk.instance_number AND r.snap_id = bk.open_id
),
c AS (
    SELECT bk.instance_number, bk.snap_time, bk.max_snap_id, r.name, r.wait_class, r.time_waited_micro AS c_time_waited_micro
    FROM bk JOIN r ON r.instance_number = bk.instance_number AND r.snap_id = bk.max_snap_id
),
p AS (
    SELECT coalesce(o.instance_number, c.instance_number) AS instance_number,
           coalesce(o.name, c.name) AS name,
           coalesce(c.wait_class, o.wait_class) AS wait_class,
           coalesce(o.snap_time, c.snap_time) AS snap_time,
           o.open_id AS open_snap_id, coalesce(o.max_snap_id, c.max_snap_id) AS max_snap_id,
           CASE WHEN c_time_waited_micro IS NULL THEN 0 WHEN c_time_waited_micro - coalesce(o_time_waited_micro, 0) < 0 THEN c_time_waited_micro ELSE c_time_waited_micro - coalesce(o_time_waited_micro, 0) END AS time_waited_micro
    FROM o FULL JOIN c ON o.instance_number = c.instance_number AND o.snap_time = c.snap_time
                       AND o.name = c.name
)
SELECT p.instance_number, p.wait_class, p.snap_time,
       CAST(round(sum(p.time_waited_micro), -4) / 1000000 AS DECIMAL(28,2)) AS time_waited_sec
FROM p
GROUP BY p.instance_number, p.wait_class, p.snap_time
